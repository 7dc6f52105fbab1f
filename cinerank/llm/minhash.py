"""Near-duplicate texts by one-permutation MinHash, banded buckets and star-shaped candidates."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm import words
from cinerank.llm.components import connected_components
from cinerank.llm.joins import counted_keys
from cinerank.session import work_dir

SLOTS, BAND_ROWS = 256, 6
TALLY_SIZE = 1 << 20
_slot = np.arange(SLOTS, dtype=np.uint64)
_PROBE_START = words.mix(_slot + np.uint64(1))
_PROBE_STRIDE = words.mix(_slot + np.uint64(7919)) | np.uint64(1)


def _shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of every row."""
    for _, rows, data, offsets in words.slices(texts):
        data = words.LOWER[data]
        starts, ends, row = words.spans(data, offsets, words.NOT_SPACE)
        hashed = words.hashes(data, starts, ends)
        cut = np.searchsorted(row, np.arange(rows + 1))
        for k in range(rows):
            yield np.unique(words.shingles(hashed[cut[k] : cut[k + 1]], size))


def _signature(shingle_set: np.ndarray) -> np.ndarray:
    """Smallest hash in each slot; an empty slot borrows from a slot found by its own probe sequence."""
    slot = (shingle_set >> np.uint64(56)).astype(np.int64)
    filled, first = np.unique(slot, return_index=True)
    out = np.zeros(SLOTS, dtype=np.uint64)
    has = np.zeros(SLOTS, dtype=bool)
    out[filled], has[filled] = shingle_set[first], True
    if len(filled) == 1:
        out[:] = shingle_set[0]
        return out
    empty = np.flatnonzero(~has)
    step = np.uint64(0)
    while len(empty):
        probe = ((_PROBE_START[empty] + step * _PROBE_STRIDE[empty]) % np.uint64(SLOTS)).astype(np.int64)
        found = has[probe]
        out[empty[found]] = out[probe[found]]
        empty, step = empty[~found], step + np.uint64(1)
    return out


def _signatures(size: int):
    bands = SLOTS // BAND_ROWS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, one, two, keys = [], [], [], []
            for own in _shingle_sets(batch.column(1), size):
                n.append(len(own))
                one.append(int(np.sum(own).astype(np.int64)))
                two.append(int(np.sum(words.mix(own + np.uint64(3))).astype(np.int64)))
                if not len(own):
                    keys.append([])
                    continue
                sig = _signature(own)
                key = np.arange(bands, dtype=np.uint64)
                for k in range(BAND_ROWS):
                    key = words.mix(key * np.uint64(0xA0761D6478BD642F) + sig[k : bands * BAND_ROWS : BAND_ROWS])
                keys.append(key.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(one, pa.int64()), pa.array(two, pa.int64())]
                + [pa.array(keys, pa.list_(pa.int64()))],
                names=["id", "n", "f1", "f2", "keys"],
            )

    return run


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [x.view(np.int64) for x in _shingle_sets(batch.column(1), size)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(own, pa.list_(pa.int64()))], names=["id", "members"])

    return run


def _tally(size: int):
    """How often shingles fall into each of TALLY_SIZE cells, for one task's texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times = np.zeros(TALLY_SIZE, dtype=np.int64)
        for batch in batches:
            own = np.concatenate([np.zeros(0, np.uint64), *_shingle_sets(batch.column(1), size)])
            times += np.bincount((own % np.uint64(TALLY_SIZE)).astype(np.int64), minlength=TALLY_SIZE)
        cell = np.flatnonzero(times)
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(times[cell])], names=["cell", "times"])

    return run


def _rarest(size: int, percent: int, times: np.ndarray):
    """The shingles of each text that come first by rarity: any similar text shares one of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            found, n = [], []
            for own in _shingle_sets(batch.column(1), size):
                order = np.lexsort((own, times[(own % np.uint64(TALLY_SIZE)).astype(np.int64)]))
                found.append(own[order[: len(own) - -(-percent * len(own) // 100) + 1]].view(np.int64))
                n.append(len(own))
            many = [len(x) for x in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(np.repeat(np.arange(len(n)), many))), pa.array(np.concatenate(found))]
                + [pa.array(np.concatenate([np.arange(k) for k in many])), pa.array(np.repeat(n, many))],
                names=["id", "shingle", "place", "n"],
            )

    return run


def _sharing_rare(spark: SparkSession, sides: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs (a, b) that may be similar, of texts in different components, one of them `aside`.

    All texts order their shingles alike, the rarest first.  Similar sets
    share a shingle before so many have passed in either that too few are
    left, which texts that only share a common body do not.  The order is a
    matter of cost alone, so counts come from a table of fixed size.
    """
    path = f"{work_dir(spark, 'rare')}/rows"
    own = texts.join(counted_keys(spark, sides.select("id")), "id", "left_semi").dropDuplicates(["id"])
    cells = own.mapInArrow(words.released(_tally(size)), "cell long, times long").groupBy("cell").agg(F.sum("times").alias("times")).toArrow()
    times = np.zeros(TALLY_SIZE, dtype=np.int64)
    times[cells["cell"].to_numpy()] = cells["times"].to_numpy()
    rare = own.mapInArrow(words.released(_rarest(size, percent, times)), "id long, shingle long, place long, n long")
    rare.join(sides, "id").write.parquet(path)
    rare = spark.read.parquet(path)
    x, y = rare.where("aside").alias("x"), rare.alias("y")
    needed = percent * (F.col("x.n") + F.col("y.n"))
    left = F.least(F.col("x.n") - F.col("x.place"), F.col("y.n") - F.col("y.place"))
    near = (F.col("x.component") != F.col("y.component")) & (left * (100 + percent) >= needed)
    pairs = x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & near)
    return pairs.select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()


def _confirmed(spark: SparkSession, pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    ids = counted_keys(spark, pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct())
    sets = texts.join(ids, "id", "left_semi").mapInArrow(words.released(_sets(size)), "id long, members array<long>")
    path = f"{work_dir(spark, 'sets')}/rows"
    sets.write.parquet(path)
    sets = spark.read.schema(sets.schema).parquet(path)
    both = pairs.join(sets.select(F.col("id").alias("a"), F.col("members").alias("x")), "a").join(
        sets.select(F.col("id").alias("b"), F.col("members").alias("y")), "b"
    )
    shared = F.size(F.array_intersect("x", "y"))
    return (
        both.select("a", "b", shared.alias("shared"), (F.size("x") + F.size("y")).alias("total"))
        .where(F.col("shared") * 100 >= percent * (F.col("total") - F.col("shared")))
        .select("a", "b")
    )


def near_duplicates(
    spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 85
) -> DataFrame:
    """One row per document: id, n_shingles, component_id (smallest linked id) and kept.

    Texts with equal shingle sets form one class, handled once.  Class
    representatives fall into band buckets; in each bucket all members are
    compared with the one that shares most buckets, so a bucket of m texts
    gives m - 1 pairs.  Only members that are still in another component than
    the rest of their bucket are then compared with others, if they share a
    shingle that is rare enough, so links between texts that both differ from
    the centre are found as well.  Every link is confirmed on full shingle sets.

    NULL, empty and blank texts have no shingles and link with nothing.  Rows
    without an id form no links; repeated rows are returned as often as given.
    Other columns are ignored.  An empty table gives an empty result.
    """
    folder = work_dir(spark, "near-duplicates")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = written(
        texts.mapInArrow(words.released(_signatures(shingle_words)), "id long, n long, f1 long, f2 long, keys array<long>"), "signatures"
    )
    equal = ["f1", "f2", "n"]
    classes = signed.where("n > 0 and id is not null").groupBy(*equal).agg(F.min("id").alias("rep"))
    classes = written(classes, "classes")
    reps = signed.join(classes.select(F.col("rep").alias("id"), *equal), ["id", *equal], "left_semi").dropDuplicates(["id"])
    rows = reps.select("id", F.explode("keys").alias("key"))
    crowded = rows.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    crowded = written(rows.join(crowded, "key"), "crowded")

    fame = crowded.groupBy("id").agg(F.sum("members").alias("fame"))
    known = written(crowded.select("key", "id").join(fame, "id"), "known")
    centre = known.groupBy("key").agg(F.max(F.struct("fame", (-F.col("id")).alias("low"))).alias("top"))
    stars = written(
        known.join(centre.select("key", (-F.col("top.low")).alias("centre")), "key")
        .where("id <> centre")
        .select(F.col("centre").alias("a"), F.col("id").alias("b"))
        .distinct(),
        "stars",
    )
    links = written(_confirmed(spark, stars, texts, shingle_words, percent), "star-links")
    first = connected_components(spark, links)

    labelled = crowded.select("key", "id").join(first, "id", "left").withColumn("component", F.coalesce("component", "id"))
    split = labelled.groupBy("key", "component").agg(F.count("*").alias("size"))
    split = split.groupBy("key").agg(F.max(F.struct("size", "component")).alias("main"), F.count("*").alias("parts"))
    open_ids = labelled.join(split.where("parts > 1").select("key", F.col("main.component").alias("main")), "key")
    sides = written(open_ids.groupBy("id", "component").agg(F.max(F.col("component") != F.col("main")).alias("aside")), "sides")
    rest = _sharing_rare(spark, sides, texts, shingle_words, percent)
    tried = stars.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    rest = written(rest.join(tried, ["a", "b"], "left_anti"), "rest")
    more = written(_confirmed(spark, rest, texts, shingle_words, percent), "rest-links")
    final = connected_components(spark, links.unionByName(more)) if more.head(1) else first

    reached = classes.join(final.withColumnRenamed("id", "rep"), "rep", "left").select(
        *equal, F.coalesce("component", "rep").alias("component")
    )
    return (
        signed.select("id", *equal)
        .join(reached, equal, "left")
        .select(
            F.col("id").alias(id_col),
            F.col("n").alias("n_shingles"),
            F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True)))
    )


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, percent: int = 80) -> DataFrame:
    """One document (columns doc_id, text and any others) of each group: the one with the smallest id.

    Texts are copies from `percent` of common shingles on.
    Documents without words or without an id are all kept; of rows that
    repeat an id all are kept or none.
    """
    # Copies are few beside the documents kept, so their ids are what is joined.
    gone = counted_keys(spark, near_duplicates(spark, docs, percent=percent).where("not kept").select("doc_id").distinct())
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)
