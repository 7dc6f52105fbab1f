"""Operators on small hand-made rows, including the awkward cases."""

from __future__ import annotations

import math
from pyspark.sql import functions as F

from cinerank.functions.columns import publishing_year, rmse, strip_title_year
from cinerank.operators import explore
from cinerank.operators.clean import clean_joined
from cinerank.operators.split import natural_anti_join, strata_counts
from cinerank.operators.sweep import best_of, penalty_values
from cinerank.sources.catalog import film_genres, ingest_movie_catalog, parse_catalog_lines
from cinerank.sources.feed import feed_quarantine, ingest_rating_feed


def test_title_year_rules(spark):
    titles = [
        ("Toy Story (1995)", "Toy Story", 1995.0),
        ('"Quoted" (Alt) (1996)', '"Quoted" (Alt)', 1996.0),
        ("No Year", "No Year", None),
        ("B (1995-96)", "B (1995-96)", None),
        ("C (1999) ", "C (1999) ", None),
        ("Name (a.k.a. Other) (1999)", "Name (a.k.a. Other)", 1999.0),
    ]
    df = spark.createDataFrame([(t,) for t, _, _ in titles], "title string")
    got = df.select(strip_title_year("title").alias("t"), publishing_year("title").alias("y")).collect()
    assert [(r.t, r.y) for r in got] == [(t, y) for _, t, y in titles]


def test_catalog_split_and_repeats(spark):
    lines = spark.createDataFrame(
        [
            (1, "3::A::B::C|D"),
            (2, "5::A (1990)"),
            (3, "7::Dup (2000)::Drama\r"),
            (4, "7::Dup (2000)::Drama"),
            (5, "no separator"),
            (6, "x1::Bad id::Drama"),
            (7, "9::Empty genres::"),
        ],
        "line_no bigint, line string",
    )
    films = {r.movie_id: (r.title, r.genres) for r in ingest_movie_catalog(lines).collect()}
    assert films == {
        3: ("A", "B::C|D"),
        5: ("A (1990)", ""),
        7: ("Dup (2000)", "Drama"),
        9: ("Empty genres", ""),
    }
    parsed = {r.line_no: r.accepted for r in parse_catalog_lines(lines).collect()}
    assert parsed[5] is False and parsed[6] is False and parsed[1] is True


def test_genre_pieces_keep_empty_and_null(spark):
    films = spark.createDataFrame(
        [(1, "T", "a|b"), (2, "T", ""), (3, "T", "(no genres listed)")],
        "movie_id bigint, title string, genres string",
    )
    rows = sorted((r.movie_id, r.position, r.genre) for r in film_genres(films).collect())
    assert rows == [(1, 1, "a"), (1, 2, "b"), (2, 1, ""), (3, 1, "(no genres listed)")]
    joined = spark.createDataFrame(
        [(1, 1, 4.0, 0, "X (2000)", "a|b"), (2, 2, 3.0, 0, "Y", ""), (3, 3, 2.0, 0, None, None)],
        "user_id bigint, movie_id bigint, rating double, ts bigint, title string, genres string",
    )
    got = sorted(((r.movie_id, r.genres) for r in clean_joined(joined).collect()), key=repr)
    assert got == sorted([(1, "a"), (1, "b"), (2, ""), (3, None)], key=repr)


def test_rmse_is_null_when_a_prediction_is_missing(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, None), (3.0, 3.0)], "t double, p double")
    assert df.agg(rmse("t", "p")).first()[0] is None
    full = spark.createDataFrame([(1.0, 2.0), (3.0, 1.0)], "t double, p double")
    assert math.isclose(full.agg(rmse("t", "p")).first()[0], math.sqrt(2.5))


def test_quartiles_interpolate(spark):
    df = spark.createDataFrame([(v,) for v in (1.0, 2.0, 3.0, 10.0)], "rating double")
    r = explore.rating_summary(df).first()
    assert (r.q1, r.median, r.q3) == (1.75, 2.5, 4.75)


def test_strata_example(spark):
    # quantiles 0.5, 3, 4, 4, 5 -> strata [0.5,3], (3,4], (4,5]
    values = [0.5, 3.0, 4.0, 4.0, 5.0]
    df = spark.createDataFrame([(v,) for v in values], "rating double")
    rows = [(r.stratum, r.lower_break, r.upper_break, r.n_rows) for r in strata_counts(df).collect()]
    assert rows == [(1, 0.5, 3.0, 2), (2, 3.0, 4.0, 2), (3, 4.0, 5.0, 1)]


def test_draw_count_is_exact(spark):
    from cinerank.operators.split import draw_count

    df = spark.createDataFrame([(30,), (70,), (31,)], "n bigint")
    assert [r[0] for r in df.select(draw_count(F.col("n"), 0.1)).collect()] == [3, 7, 4]


def test_argmin_takes_smallest_penalty_on_ties(spark):
    df = spark.createDataFrame([(1, 1.0, 0.5), (2, 1.2, 0.4), (3, 1.4, 0.4)], "idx int, penalty double, rmse double")
    r = best_of(df).first()
    assert (r.idx, r.penalty) == (2, 1.2)


def test_penalty_grid_values():
    grid = penalty_values()
    assert len(grid) == 46 and grid[0] == 1.0 and grid[16] == 4.2 and grid[-1] == 10.0


def test_natural_anti_join_matches_nulls_and_keeps_repeats(spark):
    left = spark.createDataFrame(
        [(1, None), (1, None), (2, "x"), (3, "y")], "a int, b string"
    )
    right = spark.createDataFrame([(1, None), (3, "z")], "a int, b string")
    got = sorted((r.a, r.b) for r in natural_anti_join(left, right).collect())
    assert got == [(2, "x"), (3, "y")]


def test_feed_validation(spark):
    # Made-up delivery lines covering each validation rule.
    lines = [
        (1, "7::9::3.5::1200000000", True),
        (2, " 7 :: 9 :: 4 :: 1200000000 ", True),
        (3, "7,9,4,1200000000", False),
        (4, "7::9::NA::1200000000", False),
        (5, "u7::9::4::1200000000", False),
        (6, "7::9::4.25::1200000000", False),
        (7, "7::9::5.5::1200000000", False),
        (8, "7::9::4::1200000000::mobile", False),
        (9, "7::9::4", False),
        (10, "", False),
        (11, "7::9::0::1200000000", False),
    ]
    rows = [(e, None, line) for e, line, _ in lines] + [(1, None, "7::9::3.5::1200000000")]
    feed = spark.createDataFrame(rows, "event_id bigint, received_at timestamp, line string")
    valid = {r.event_id for r in ingest_rating_feed(feed).collect()}
    bad = {r.event_id for r in feed_quarantine(feed).collect()}
    assert valid == {e for e, _, ok in lines if ok}
    assert bad == {e for e, _, ok in lines if not ok}
    assert ingest_rating_feed(feed).count() == len(valid)


def test_catalog_text_lines_numbered_in_file_order_across_splits(spark, tmp_path):
    from cinerank.sources.text import read_catalog_text

    # Two catalog files, each long enough to be cut into several splits.
    names = {"a.txt": range(0, 3000), "b.txt": range(3000, 4500)}
    for name, ids in names.items():
        body = "".join(f"{i}::Film {i} (19{i % 100:02d})::Drama\n" for i in ids)
        (tmp_path / name).write_text(body)
    # A trailing carriage return stays part of its line.
    with open(tmp_path / "b.txt", "a") as fh:
        fh.write("4500::Last (2000)::Comedy\r\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        got = read_catalog_text(spark, str(tmp_path))
        assert got.rdd.getNumPartitions() > 4
        rows = got.orderBy("line_no").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert [r.line_no for r in rows] == list(range(1, 4502))
    assert all(r.line.startswith(f"{r.line_no - 1}::") for r in rows)
    assert rows[-1].line.endswith("\r")


def test_preview_numbers_rows_in_order(spark):
    rows = spark.createDataFrame(
        [(3, "c"), (1, "a"), (2, "b"), (1, "a")], "k int, v string"
    )
    got = explore.preview(rows, [F.asc("k"), F.asc("v")], {"v": "Value"}, 3).collect()
    assert [(r.Row, r.Value) for r in got] == [(1, "a"), (2, "a"), (3, "b")]


def test_written_key_sets_match_plain_distinct_with_nulls(spark, tmp_path):
    from cinerank.operators.split import flag_covered, keys_covered

    reference = spark.createDataFrame(
        [(1, 10, "Drama"), (1, 11, None), (2, 10, "Comedy"), (2, 10, "Comedy")],
        "movie_id long, user_id long, genres string",
    )
    candidate = spark.createDataFrame(
        [(1, 10, None), (1, 10, "Drama"), (3, 10, "Drama"), (2, 12, "Comedy"), (2, 11, "War"),
         (1, 11, None), (1, 11, None)],
        "movie_id long, user_id long, genres string",
    )
    keys = ["movie_id", "user_id", "genres"]
    plain = keys_covered(candidate, reference, keys)
    written = keys_covered(candidate, reference, keys, str(tmp_path / "a"))
    assert sorted(map(tuple, written.collect()), key=repr) == sorted(map(tuple, plain.collect()), key=repr)
    assert written.count() == 4
    flags = flag_covered(candidate, reference, keys, workdir=str(tmp_path / "b"))
    assert flags.filter("_covered").count() == 4 and flags.count() == 7


def test_a_draw_is_exact_with_few_different_prefixes(spark, tmp_path):
    from hashlib import md5

    from cinerank.operators.split import draw_stratified

    # The two rows of the highest stratum may both lie far above the share to draw.
    rows = [(k, float(k % 4)) for k in range(20_000)] + [(k, 9.0) for k in (20_001, 20_002)]
    df = spark.createDataFrame(rows, "id long, rating double")
    drawn = {r["id"] for r in draw_stratified(df, ["id"], str(tmp_path)).where("_drawn").collect()}
    wanted = set()
    for low, high in ((-1, 1), (1, 2), (2, 3), (3, 9)):
        stratum = sorted((md5(f"1|{k}".encode()).hexdigest(), k) for k, r in rows if low < r <= high)
        wanted |= {k for _, k in stratum[: -(-len(stratum) // 10)]}
    assert len(drawn) == len(wanted)
    assert spark.read.parquet(f"{tmp_path}/rows").select("_prefix").distinct().count() <= 2 * 0.1 * 16**3 + 2
    assert drawn == wanted


def test_a_split_writes_only_its_drawn_rows_twice(spark, tmp_path):
    import pyarrow.parquet as pq

    from cinerank.plans.split_jobs import write_train_test_split

    id_, n = F.col("id"), 6000
    rows = spark.range(n).select(
        (id_ % 50).alias("user_id"),
        (id_ % 7).alias("movie_id"),
        (F.lit(0.5) + id_ % 10 / 2).alias("rating"),
        F.lit("A film").alias("title"),
        F.when(id_ % 3 > 0, F.lit("Drama")).alias("genres"),
        F.lit(2005).alias("review_year"),
        F.lit(1999.0).alias("publishing_year"),
        id_.alias("ts"),
    )
    sides = {r["split"]: r["count"] for r in write_train_test_split(spark, rows, str(tmp_path)).groupBy("split").count().collect()}
    assert sum(sides.values()) == n and n / 10 <= sides["testing"] <= n / 10 + 4
    tables = [pq.ParquetFile(f) for f in tmp_path.rglob("*.parquet")]
    assert sum(t.metadata.num_rows for t in tables if "ts" in t.schema_arrow.names) < 1.2 * n


def test_joint_fit_moves_each_rating_once(spark, tmp_path):
    from cinerank.operators.joint import joint_effects

    id_ = F.col("id")
    rows = spark.range(4000).select(
        (id_ * 7 % 331).alias("user_id"), (id_ * id_ % 47).alias("movie_id"), F.when(id_ % 3 > 0, (id_ % 5).cast("string")).alias("genres"), (id_ * 13 % 10 / 2 + 0.5).alias("rating")
    )
    mu, found, rounds = joint_effects(rows, str(tmp_path), 2.0)
    effects = {(r["kind"], r["k"]): (r["x"], r["n"]) for r in found.collect()}
    left = {key: 0.0 for key in effects}
    for r in rows.collect():
        keys = [(0, f"S{r['movie_id']}"), (1, f"S{r['user_id']}"), (2, "N" if r["genres"] is None else f"S{r['genres']}")]
        total = sum(effects[k][0] for k in keys)
        for k in keys:
            left[k] += r["rating"] - mu - total + effects[k][0]
    assert all(abs(left[k] / (n + 2.0) - x) < 1e-9 for k, (x, n) in effects.items())
    # However many rounds the fit takes, it writes no table for each.
    assert rounds > 5 and len({f.parent for f in tmp_path.rglob("*.parquet")}) <= 3


def test_later_effects_follow_from_sums_of_the_rows(spark, tmp_path):
    from cinerank.operators.effects import EffectModel, fit_effects

    keys = ("movie_id", "user_id", "genres", "released", "reviewed")
    rows = [(i % 7, i % 11, "ABC"[i % 3] if i % 5 else None, 1990 + i % 4, 2000 + i % 2, 0.5 + i * i % 10 / 2) for i in range(300)]
    train = spark.createDataFrame(rows, "movie_id long, user_id long, genres string, released int, reviewed int, rating double")
    model = fit_effects(train, keys, 2.0, workdir=str(tmp_path))
    assert spark.read.parquet(f"{tmp_path}/cells").count() < 60
    for i, key in enumerate(keys):
        left = EffectModel(model.mu, keys[:i], model.effects).predict(train).groupBy(key)
        sums = left.agg((F.sum(F.col("rating") - F.col("prediction")) / (F.count("*") + 2.0)).alias("e"), F.count("*").alias("n"))
        expected = {r[key]: (round(r["e"], 9), r["n"]) for r in sums.collect()}
        assert {r[key]: (round(r["effect"], 9), r["n_rows"]) for r in model.effects[key].collect()} == expected


def test_models_split_only_the_columns_they_use(spark, tmp_path):
    from cinerank.plans.split_jobs import MODEL_COLUMNS, training_and_testing

    ratings = spark.range(400).selectExpr("id % 20 as user_id", "id % 4 as movie_id", "cast(id % 10 as double) / 2 as rating", "id as ts")
    ratings.write.parquet(f"{tmp_path}/ratings.parquet")
    lines = [(k, f"{k}::Film {k} (199{k})::Drama|Comedy") for k in range(4)]
    spark.createDataFrame(lines, "line_no long, line string").write.parquet(f"{tmp_path}/movie_lines.parquet")
    some, every = training_and_testing(spark, str(tmp_path), MODEL_COLUMNS), training_and_testing(spark, str(tmp_path))
    for few, full in zip(some, every):
        assert set(few.columns) == set(MODEL_COLUMNS)
        assert sorted(map(str, few.select(*MODEL_COLUMNS).collect())) == sorted(map(str, full.select(*MODEL_COLUMNS).collect()))
