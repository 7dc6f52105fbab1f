"""Benchmark passages in documents, found by winnowed fingerprints and confirmed word by word."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm.joins import counted_keys
from cinerank.session import work_dir

GRAM_WORDS = 5
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _words(text: Column) -> Column:
    """Runs of letters, digits and characters beyond ASCII; only A-Z are lower-cased."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))
    return F.array_remove(F.split(F.coalesce(lowered, F.lit("")), _BETWEEN_WORDS), "")


def _grams(words: Column, size: int) -> Column:
    """Hash of the words from each place on; empty where there are too few."""
    places = F.when(F.size(words) >= size, F.sequence(F.lit(1), F.size(words) - size + 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda k: F.xxhash64(F.slice(words, k, size)))


def _winnowed(grams: Column, window: int) -> Column:
    """Smallest hash of each window of hashes.  Equal runs of words choose equal hashes."""
    if window == 1:
        return F.array_distinct(grams)
    places = F.when(F.size(grams) >= window, F.sequence(F.lit(1), F.size(grams) - window + 1)).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.transform(places, lambda k: F.array_min(F.slice(grams, k, window))))


def _windows(words: Column, size: int) -> Column:
    places = F.when(F.size(words) >= size, F.sequence(F.lit(1), F.size(words) - size + 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda k: F.struct(k.alias("at"), F.array_join(F.slice(words, k, size), " ").alias("window")))


def benchmark_overlap(
    spark: SparkSession, docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", window_words: int = 10
) -> DataFrame:
    """One row per document: id, n_words, n_hit, items (sorted item ids as strings) and contaminated.

    A window is `window_words` consecutive words of an item, or the whole of
    a shorter item.  A document's word is hit if it lies in any occurrence of
    a window.  Fingerprints are the smallest hash of each run of k-grams that
    a window spans, so every occurrence has one in common with its item; the
    joined fingerprints name the texts whose windows are then compared as
    plain words.  Equal texts are compared once.

    NULL, empty and wordless texts are clean, and such items have no windows.
    Repeated rows are returned as often as given, NULL ids too; repeated items
    count once.  An empty benchmark leaves all documents clean.
    """
    folder = work_dir(spark, "decontaminate")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    items = benchmark.select(F.col("item_id").cast("string").alias("item"), _words(F.col("text")).alias("words"))
    items = written(
        items.where(F.size("words") > 0).withColumn("size", F.least(F.size("words"), F.lit(window_words))), "items"
    )
    texts = docs.select(F.col(text_col).alias("text"))
    found = None
    # One length in most benchmarks; at most `window_words`.
    for size in sorted(r[0] for r in items.select("size").distinct().collect()):
        gram = min(GRAM_WORDS, size)
        own = items.where(F.col("size") == size)
        prints = written(
            own.select(F.explode(_winnowed(_grams(F.col("words"), gram), size - gram + 1)).alias("print")).distinct(), f"prints-{size}"
        )
        windows = written(
            own.select("item", F.explode(_windows(F.col("words"), size)).alias("w")).select("item", F.col("w.window").alias("window")).distinct(),
            f"windows-{size}",
        )
        hashed = texts.select(F.md5("text").alias("key"), _words(F.col("text")).alias("words"))
        hashed = hashed.select("key", _grams(F.col("words"), gram).alias("grams"))
        marks = hashed.select("key", F.explode(_winnowed(F.col("grams"), size - gram + 1)).alias("print"))
        hits = written(marks.join(prints, "print").select("key", "print").distinct(), f"marks-{size}")
        hits = hits.groupBy("key").agg(F.collect_set("print").alias("prints"))
        near = texts.withColumn("key", F.md5("text")).join(counted_keys(spark, hits.select("key")), "key", "left_semi")
        near = near.dropDuplicates(["key"]).join(hits, "key")
        near = near.select("key", "prints", _words(F.col("text")).alias("words"))
        near = near.select("key", "prints", "words", _grams(F.col("words"), gram).alias("grams"))
        marked = F.transform("grams", lambda g: F.array_contains("prints", g))
        near = near.select("key", "words", marked.alias("marked"))
        kept = F.filter(
            _windows(F.col("words"), size), lambda w: F.array_contains(F.slice("marked", w["at"], size - gram + 1), True)
        )
        placed = near.select("key", F.explode(kept).alias("w")).select("key", "w.at", "w.window")
        place = placed.join(windows, "window").select("key", "at", "item", F.lit(size).alias("size"))
        found = place if found is None else found.unionByName(place)
    counted = docs.select(F.col(id_col), F.md5(text_col).alias("key"), F.size(_words(F.col(text_col))).cast("long").alias("n_words"))
    if found is None:
        hit = spark.createDataFrame([], "key string, n_hit long, items array<string>")
    else:
        found = written(found, "found")
        covered = found.select("key", "at", "size").distinct()
        covered = covered.select("key", F.explode(F.sequence("at", F.col("at") + F.col("size") - 1)).alias("word")).distinct()
        named = found.select("key", "item").distinct().groupBy("key").agg(F.array_sort(F.collect_list("item")).alias("items"))
        hit = written(covered.groupBy("key").agg(F.count("*").alias("n_hit")).join(named, "key"), "hit")
    return counted.join(hit, "key", "left").select(
        id_col,
        "n_words",
        F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.coalesce(F.col("n_hit") > 0, F.lit(False)).alias("contaminated"),
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents that hold no benchmark window, with their columns; each row is judged by its own text, with or without an id."""
    texts = docs.select(F.md5(text_col).alias("_bad"), F.col(text_col).alias("text"))
    bad = benchmark_overlap(spark, texts, benchmark, "_bad").where("contaminated").select("_bad").distinct()
    return docs.join(counted_keys(spark, bad), F.md5(docs[text_col]) == F.col("_bad"), "left_anti")
