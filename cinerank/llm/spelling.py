"""Spelling variants: words of a corpus that differ by one character, grouped under the most frequent form.

Near words are found with an index of variable-length grams instead of by
comparing all words.  A gram is a beginning or an ending of words.  The gram
dictionary counts them over the whole vocabulary and is pruned by frequency:
only beginnings and endings of more than `max_words` words are kept, and a
word's own gram is the shortest one beyond them, so its list in the index
holds at most `max_words` words however large the vocabulary gets.

One changed character affects only grams that it lies in.  Where a word's two
grams do not overlap, one of them survives every edit, and near words meet in
one of two short lists.  Where they overlap, an edit inside the overlap
affects both; for these places the lists of everything before and of everything
after the edit are merged, that is, looked up as one joint key.  Candidates
are then compared in full.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm.joins import counted_keys
from cinerank.session import work_dir

MIN_GRAM = 3
MAX_GRAM_WORDS = 32
_DISTINCT_KEPT = 200_000
#: For Latin-1 bytes: A-Z become a-z, those and U+00C0 to U+00FF stay, all else turns into spaces.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 192 else 32 for c in range(256))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[bytes] = Counter()

    def emit() -> pa.RecordBatch:
        found = pa.array([w.decode("latin-1") for w in counts], pa.string())
        return pa.RecordBatch.from_arrays([found, pa.array(counts.values(), pa.int64())], names=["word", "n"])

    for batch in batches:
        for text in batch.column(0):
            # One byte for each character: whatever Latin-1 lacks becomes '?', which ends a word just as well.
            counts.update((text.as_py() or "").encode("latin-1", "replace").translate(LETTERS).split())
            if len(counts) >= _DISTINCT_KEPT:
                yield emit()
                counts.clear()
    yield emit()


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """word and n: how often each run of Latin letters, A-Z lower-cased, stands in the texts.

    NULL and empty texts have no words.  Tasks count their own texts first, so
    a word that is everywhere costs the shuffle one row from each task.
    """
    counted = docs.select(text_col).mapInArrow(_count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _gram_lengths(spark: SparkSession, vocabulary: DataFrame, max_words: int) -> DataFrame:
    """The vocabulary with size, and opening and closing: the lengths of each word's two grams.

    A length of size + 1 says that even the whole word begins (or ends) more than `max_words` words.
    """
    size = F.length("word")
    lengths = F.sequence(F.lit(MIN_GRAM), size)
    grams = vocabulary.where(size >= MIN_GRAM).select(
        "word",
        F.explode(
            F.concat(
                F.transform(lengths, lambda k: F.struct(F.lit(True).alias("opens"), k.alias("k"), F.substring("word", F.lit(1), k).alias("gram"))),
                F.transform(lengths, lambda k: F.struct(F.lit(False).alias("opens"), k.alias("k"), F.substring("word", size - k + 1, k).alias("gram"))),
            )
        ).alias("g"),
    ).select("word", "g.*")
    frequent = grams.groupBy("opens", "gram").count().where(F.col("count") > max_words).select("opens", "gram")
    longest = lambda opens: F.coalesce(F.max(F.when(F.col("opens") == opens, F.col("k"))), F.lit(MIN_GRAM - 1)) + 1
    known = grams.join(counted_keys(spark, frequent), ["opens", "gram"]).groupBy("word").agg(
        longest(True).alias("opening"), longest(False).alias("closing")
    )
    shortest = lambda side: F.coalesce(F.col(side), F.lit(MIN_GRAM)).alias(side)
    return vocabulary.join(known, "word", "left").select("word", "n", size.alias("size"), shortest("opening"), shortest("closing"))


def _index(sized: DataFrame) -> DataFrame:
    """One row for each list of the index that a word stands in: kind ('<', '>' or '-'), gram, and the word's columns."""
    word, size, opening, closing = (F.col(c) for c in ("word", "size", "opening", "closing"))
    entry = lambda kind, gram: F.struct(F.lit(kind).alias("kind"), gram.alias("gram"))
    # Places of an edit that lie in both grams; without the character there, equal rests meet.
    first, last = F.greatest(size - closing, F.lit(0)), F.least(opening, size) - 1
    without = lambda p: F.concat(F.substring("word", F.lit(1), p), F.substring("word", p + 2, size))
    rests = F.when(first <= last, F.transform(F.sequence(first, last), without)).otherwise(F.array().cast("array<string>"))
    whole = F.when(F.greatest(size - closing + 1, F.lit(0)) <= F.least(opening - 1, size), F.array(word)).otherwise(F.array().cast("array<string>"))
    lists = F.concat(
        F.when(opening <= size, F.array(entry("<", F.substring("word", F.lit(1), opening)))).otherwise(F.array()),
        F.when(closing <= size, F.array(entry(">", F.substring("word", size - closing + 1, closing)))).otherwise(F.array()),
        F.transform(F.array_distinct(F.concat(rests, whole)), lambda g: entry("-", g)),
    )
    return sized.select("*", F.explode(lists).alias("_list")).select("*", "_list.*").drop("_list")


def near_words(spark: SparkSession, vocabulary: DataFrame, max_words: int = MAX_GRAM_WORDS) -> DataFrame:
    """Every pair (a, a_n, b, b_n) of words, a < b, that differ by exactly one inserted, deleted or replaced character.

    `vocabulary` has distinct words and their n.  A NULL word is near to none.
    """
    index = _index(_gram_lengths(spark, vocabulary, max_words))
    a, b = index.alias("a"), index.alias("b")
    gram = lambda x: F.substring(f"{x}.word", F.lit(1), F.col(f"{x}.opening"))
    tail = lambda x: F.substring(f"{x}.word", F.greatest(F.col(f"{x}.size") - F.col(f"{x}.closing") + 1, F.lit(1)), F.col(f"{x}.closing"))
    # A pair may share several lists; it counts in the first of them.
    first = (F.col("a.kind") == "<") | ((gram("a") != gram("b")) & ((F.col("a.kind") == ">") | (tail("a") != tail("b"))))
    return a.join(
        b,
        (F.col("a.kind") == F.col("b.kind"))
        & (F.col("a.gram") == F.col("b.gram"))
        & (F.col("a.word") < F.col("b.word"))
        & (F.abs(F.col("a.size") - F.col("b.size")) <= 1)
        & first
        & (F.levenshtein("a.word", "b.word", 1) == 1),
    ).select(F.col("a.word").alias("a"), F.col("a.n").alias("a_n"), F.col("b.word").alias("b"), F.col("b.n").alias("b_n"))


def _roots(spark: SparkSession, forms: DataFrame, folder: str) -> DataFrame:
    """word and root: the last form reached.  Every round doubles the steps taken, and n at least doubles with each step."""
    steps = forms.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    moved, k = True, 0
    while moved:
        steps = _written(steps, f"{folder}/steps-{k}")
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        joined = _written(steps.join(further, "root", "left"), f"{folder}/joined-{k}")
        moved, k = joined.where(F.col("_next").isNotNull()).limit(1).count() > 0, k + 1
        steps = joined.select("word", F.coalesce("_next", "root").alias("root"))
    return steps


def spelling_variants(
    spark: SparkSession,
    docs: DataFrame,
    text_col: str = "text",
    min_chars: int = 5,
    min_count: int = 3,
    ratio: float = 2,
    max_words: int = MAX_GRAM_WORDS,
) -> DataFrame:
    """Every frequent word of the texts with the form it is probably a variant of.

    Columns: word, form, root, n, n_near, form_n.  Words are runs of Latin
    letters with at least `min_chars` characters that occur at least
    `min_count` times; n is how often.  Near words differ by one character;
    n_near counts them.  form is the near word with the greatest n (ties: the
    first in code-point order) if that form_n is at least `ratio` times the
    word's n, else NULL.  root is the end of the chain of forms, or the
    word itself.  Tables without words give no rows.
    """
    if ratio <= 1:
        raise ValueError("ratio must be above 1, or chains of forms could run in circles")
    folder = work_dir(spark, "spelling")
    counted = count_words(docs, text_col).where((F.length("word") >= min_chars) & (F.col("n") >= min_count))
    vocabulary = _written(counted, f"{folder}/vocabulary")
    pairs = near_words(spark, vocabulary, max_words)
    side = lambda w, o: F.struct(F.col(w).alias("word"), F.when(F.col(f"{o}_n") >= ratio * F.col(f"{w}_n"), F.struct((-F.col(f"{o}_n")).alias("n"), F.col(o).alias("form"))).alias("to"))
    sides = pairs.select(F.explode(F.array(side("a", "b"), side("b", "a"))).alias("s")).select("s.*")
    best = sides.groupBy("word").agg(F.count("*").alias("n_near"), F.min("to").alias("to"))
    forms = _written(best.select("word", "n_near", F.col("to.form").alias("form"), (-F.col("to.n")).alias("form_n")), f"{folder}/forms")
    return (
        vocabulary.join(forms, "word", "left")
        .join(_roots(spark, forms, folder), "word", "left")
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
    )
