"""Toxicity as a severity grade: cumulative-link ordinal regression on sparse word features."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm import words
from cinerank.llm.joins import counted_keys

GRADES = 3
PREFIX_BYTES = (5, 6, 7, 8)
#: Word lists of so many texts are held at once.
BATCH_ROWS = 1_000


def _counts(texts: pa.Array, vocabulary: np.ndarray | None) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Hashes of words and word beginnings with their counts, and the number of words, of every row."""
    for _, rows, data, offsets in words.slices(texts):
        data = words.LOWER[data]
        starts, ends, row = words.spans(data, offsets, words.ALPHANUMERIC)
        hashed = words.hashes(data, starts, ends)
        total = np.bincount(row, minlength=rows)
        # Inflected and compound words share their first bytes.
        every, rows_of = [hashed], [row]
        for size in PREFIX_BYTES:
            longer = ends - starts > size
            every.append(words.mix(words.hashes(data, starts[longer], starts[longer] + size) + np.uint64(size)))
            rows_of.append(row[longer])
        hashed, row = np.concatenate(every), np.concatenate(rows_of)
        if vocabulary is not None:
            place = np.minimum(np.searchsorted(vocabulary, hashed), max(len(vocabulary) - 1, 0))
            known = vocabulary[place] == hashed if len(vocabulary) else np.zeros(len(hashed), bool)
            hashed, row = place[known], row[known]
        by = np.argsort(row, kind="stable")
        hashed, row = hashed[by], row[by]
        cut = np.searchsorted(row, np.arange(rows + 1))
        for k in range(rows):
            yield *np.unique(hashed[cut[k] : cut[k + 1]], return_counts=True), int(total[k])


def _features(vocabulary: np.ndarray | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(k, BATCH_ROWS) for b in batches for k in range(0, len(b), BATCH_ROWS)):
            own = list(_counts(batch.column(1), vocabulary))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([x[0].astype(np.int64 if vocabulary is not None else np.uint64).view(np.int64) for x in own], pa.list_(pa.int64())),
                    pa.array([x[1] for x in own], pa.list_(pa.int64())),
                    pa.array([x[2] for x in own], pa.int64()),
                ],
                names=["label", "word", "times", "n_words"],
            )

    return words.released(run)


@dataclass
class SeverityModel:
    """One weight for each vocabulary word, shared by the ordered thresholds between grades."""

    vocabulary: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, value: np.ndarray) -> np.ndarray:
        """Chance that the grade lies above each threshold, for each value."""
        return 1 / (1 + np.exp(-np.clip(value[:, None] - self.thresholds[None, :], -40, 40)))


def _fit(row: np.ndarray, word: np.ndarray, n_words: int, grade: np.ndarray, grades: int, steps: int = 1500, rate: float = 0.05, shrink: float = 1e-5):
    """Likelihood ascent; thresholds are a first one and positive gaps, so they stay ordered.

    `row` and `word` name the vocabulary words that each text holds.
    """
    weights, gaps = np.zeros(n_words), np.array([1.0] + [0.0] * (grades - 2))
    moments = [np.zeros(len(weights) + len(gaps)) for _ in range(2)]
    for t in range(1, steps + 1):
        cuts = np.concatenate([gaps[:1], gaps[0] + np.cumsum(np.exp(gaps[1:]))])
        edge = np.concatenate([[-np.inf], cuts, [np.inf]])
        value = np.bincount(row, weights[word], len(grade))
        high = 1 / (1 + np.exp(np.clip(value - edge[grade + 1], -500, 500)))
        low = 1 / (1 + np.exp(np.clip(value - edge[grade], -500, 500)))
        share = np.maximum(high - low, 1e-12)
        up, down = high * (1 - high) / share, low * (1 - low) / share
        slope = -np.bincount(word, (up - down)[row], n_words) / len(grade) - shrink * weights
        at_cut = np.array([(up[grade == k].sum() - down[grade == k + 1].sum()) / len(grade) for k in range(grades - 1)])
        at_gap = np.array([at_cut.sum()] + [np.exp(gaps[k]) * at_cut[k:].sum() for k in range(1, grades - 1)])
        whole = np.concatenate([slope, at_gap])
        moments[0] = 0.9 * moments[0] + 0.1 * whole
        moments[1] = 0.99 * moments[1] + 0.01 * whole**2
        move = rate * (moments[0] / (1 - 0.9**t)) / (np.sqrt(moments[1] / (1 - 0.99**t)) + 1e-8)
        weights, gaps = weights + move[: len(weights)], gaps + move[len(weights) :]
    return weights, np.concatenate([gaps[:1], gaps[0] + np.cumsum(np.exp(gaps[1:]))])


def fit_severity(docs: DataFrame, labels: DataFrame, max_labelled: int = 6_000) -> SeverityModel:
    """Learn severity from documents labelled toxic (1) or not (0).

    At most `max_labelled` labelled documents are used, chosen by a hash of
    their id; equal texts count once.  The vocabulary is all words that stand in
    toxic documents far more often than chance; the sample bounds their number.  Grade 0 is not toxic; toxic documents are grade 1
    or 2 as they hold fewer or more different such words than their median.
    Labels that are NULL or have no document are ignored; without both kinds
    of label every document gets grade 0.
    """
    chosen = labels.where("toxic is not null and doc_id is not null").select("doc_id", F.col("toxic").cast("long").alias("_toxic"))
    chosen = chosen.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("_toxic", "text").distinct()
    plain = "label long, word array<long>, times array<long>, n_words long"
    seen = texts.mapInArrow(_features(None), plain).select("label", F.explode("word").alias("word"))
    size = texts.groupBy("_toxic").count().collect()
    n = {r[0]: r[1] for r in size}
    if not n.get(0) or not n.get(1):
        return SeverityModel(np.zeros(0, np.uint64), np.zeros(0), np.arange(1.0, GRADES) * 30)
    rate = n[1] / (n[0] + n[1])
    tally = seen.groupBy("word").agg(F.sum("label").alias("bad"), F.count("*").alias("all")).where("bad >= 3")
    # Deviations by which toxic documents with the word exceed their expected number.
    excess = (F.col("bad") - F.col("all") * rate) / F.sqrt(F.col("all") * rate * (1 - rate))
    found = tally.withColumn("excess", excess).where("excess > 4").orderBy(F.desc("excess"), "word").collect()
    vocabulary = np.sort(np.array([r["word"] for r in found], dtype=np.int64).view(np.uint64))
    rows = texts.mapInArrow(_features(vocabulary), plain).collect()
    telling = np.array([len(r["word"]) for r in rows])
    row, word = np.repeat(np.arange(len(rows)), telling), np.array([w for r in rows for w in r["word"]], dtype=np.int64)
    toxic = np.array([r["label"] for r in rows]) == 1
    grade = np.where(toxic, 1 + (telling > np.median(telling[toxic])), 0).astype(int)
    weights, cuts = _fit(row, word, len(vocabulary), grade, GRADES)
    return SeverityModel(vocabulary, weights, cuts)


def score_severity(docs: DataFrame, model: SeverityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, severity (expected grade, 0 to 2), p_toxic and toxic.

    NULL and empty texts have none of the learnt words and are not toxic.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            value = np.array([model.weights[w].sum() for w, _, _ in _counts(batch.column(1), model.vocabulary)], dtype=float)
            above = model.above(value)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(above.sum(axis=1)), pa.array(above[:, 0]), pa.array(above[:, 0] >= 0.5)],
                names=[id_col, "severity", "p_toxic", "toxic"],
            )

    return docs.select(id_col, text_col).mapInArrow(words.released(run), f"`{id_col}` {kind}, severity double, p_toxic double, toxic boolean")


def drop_toxic(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents not found toxic, with their columns; each row is judged by its own text, with or without an id."""
    texts = docs.select(F.md5("text").alias("_bad"), "text")
    bad = score_severity(texts, fit_severity(docs, labels), "_bad").where("toxic").select("_bad").distinct()
    return docs.join(counted_keys(spark, bad), F.md5(docs["text"]) == F.col("_bad"), "left_anti")
