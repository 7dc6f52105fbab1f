"""Document quality by attention over passages, learnt from labels of whole documents."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm import words

PASSAGE_WORDS, HIDDEN = 40, 12
_KINDS = [np.zeros(256, dtype=bool) for _ in range(5)]
_KINDS[0][65:91] = _KINDS[1][48:58] = _KINDS[2][128:] = True
_KINDS[3][[*b"!#$%&*|<>{}[]=_/\\~^@"]] = _KINDS[4][[*b".,;:?'\"()-"]] = True


def _passages(texts: pa.Array) -> Iterator[np.ndarray]:
    """A matrix (passages, features) for every row; a text without words is one passage of zeros."""
    for _, rows, data, offsets in words.slices(texts):
        starts, ends, row = words.spans(data, offsets, words.NOT_SPACE)
        if not len(starts):
            for _ in range(rows):
                yield np.zeros((1, N_FEATURES))
            continue
        hashed = words.hashes(words.LOWER[data], starts, ends)
        cut = np.searchsorted(row, np.arange(rows + 1))
        within = np.arange(len(row)) - cut[row]
        head = within % PASSAGE_WORDS == 0
        heads, passage = np.flatnonzero(head), np.cumsum(head) - 1
        size = np.bincount(passage).astype(float)
        length = (ends - starts).astype(float)
        chars = np.add.reduceat(length, heads)
        columns = [np.log(chars / size), size / PASSAGE_WORDS]
        for kind in _KINDS:
            total = np.concatenate([[0], np.cumsum(kind[data])])
            columns.append(np.add.reduceat((total[ends] - total[starts]).astype(float), heads) / chars)
        # Words that repeat the one before, that stood earlier in the passage, and pairs that stood earlier in the text.
        same = np.zeros(len(row))
        same[1:] = (hashed[1:] == hashed[:-1]) & (row[1:] == row[:-1])
        columns.append(np.add.reduceat(same, heads) / size)
        for key in (words.mix(hashed + passage.astype(np.uint64)), words.mix(hashed * np.uint64(3) + np.roll(hashed, 1) + row.astype(np.uint64))):
            again = np.ones(len(row))
            again[np.unique(key, return_index=True)[1]] = 0
            columns.append(np.add.reduceat(again, heads) / size)
        symbol = _KINDS[3][data[ends - 1]].astype(float)
        columns.append(np.add.reduceat(symbol, heads) / size)
        matrix = np.stack(columns, axis=1)
        own = np.searchsorted(row[heads], np.arange(rows + 1))
        for k in range(rows):
            yield matrix[own[k] : own[k + 1]] if own[k + 1] > own[k] else np.zeros((1, N_FEATURES))


N_FEATURES = 11


@dataclass
class QualityModel:
    """Passage encoder, gated attention and the score of the weighted passages."""

    mean: np.ndarray
    scale: np.ndarray
    parts: dict[str, np.ndarray]

    def forward(self, x: np.ndarray, bag: np.ndarray, n: int) -> dict[str, np.ndarray]:
        """Scores of n documents; `bag` is the document of each passage, in order."""
        p = self.parts
        x = (x - self.mean) / self.scale
        h = np.tanh(x @ p["encode"] + p["encode_0"])
        t, g = np.tanh(h @ p["look"]), 1 / (1 + np.exp(-h @ p["gate"]))
        e = (t * g) @ p["weigh"]
        top = np.full(n, -np.inf)
        np.maximum.at(top, bag, e)
        a = np.exp(e - top[bag])
        a /= np.bincount(bag, a, n)[bag]
        z = np.stack([np.bincount(bag, a * h[:, k], n) for k in range(h.shape[1])], axis=1)
        score = 1 / (1 + np.exp(-np.clip(z @ p["out"] + p["out_0"], -40, 40)))
        return {"x": x, "h": h, "t": t, "g": g, "a": a, "z": z, "score": score}


def _train(x: np.ndarray, bag: np.ndarray, label: np.ndarray, steps: int = 300, rate: float = 0.02) -> QualityModel:
    random = np.random.default_rng(7)
    d, k = x.shape[1], HIDDEN
    shape = {"encode": (d, k), "encode_0": (k,), "look": (k, k), "gate": (k, k), "weigh": (k,), "out": (k,), "out_0": ()}
    parts = {name: np.asarray(random.normal(0, 0.3, s)) for name, s in shape.items()}
    model = QualityModel(x.mean(axis=0), x.std(axis=0) + 1e-3, parts)
    first, second = ({name: np.zeros(s) for name, s in shape.items()} for _ in range(2))
    n = len(label)
    # Both labels weigh the same half-way between their shares and equal parts.
    share = label.mean()
    weight = np.where(label == 1, (share * 0.5) ** 0.5 / share, ((1 - share) * 0.5) ** 0.5 / (1 - share)) / n
    for step in range(1, steps + 1):
        f, p = model.forward(x, bag, n), model.parts
        off = (f["score"] - label) * weight
        dz = off[:, None] * p["out"]
        dh = f["a"][:, None] * dz[bag]
        da = (dz[bag] * f["h"]).sum(axis=1)
        de = f["a"] * (da - np.bincount(bag, f["a"] * da, n)[bag])
        dt = de[:, None] * p["weigh"] * f["g"] * (1 - f["t"] ** 2)
        dg = de[:, None] * p["weigh"] * f["t"] * f["g"] * (1 - f["g"])
        dh += dt @ p["look"].T + dg @ p["gate"].T
        dx = dh * (1 - f["h"] ** 2)
        slope = {
            "encode": f["x"].T @ dx, "encode_0": dx.sum(axis=0), "look": f["h"].T @ dt, "gate": f["h"].T @ dg,
            "weigh": (f["t"] * f["g"]).T @ de, "out": f["z"].T @ off, "out_0": off.sum(),
        }
        for name, s in slope.items():
            s = s + 1e-4 * p[name]
            first[name] = 0.9 * first[name] + 0.1 * s
            second[name] = 0.999 * second[name] + 0.001 * s**2
            p[name] = p[name] - rate * (first[name] / (1 - 0.9**step)) / (np.sqrt(second[name] / (1 - 0.999**step)) + 1e-8)
    return model


def _bags(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, int]:
    own = list(_passages(texts))
    return np.concatenate(own), np.repeat(np.arange(len(own)), [len(x) for x in own]), len(own)


def fit_quality(docs: DataFrame, labels: DataFrame, max_labelled: int = 2_500) -> QualityModel | None:
    """Learn from at most `max_labelled` labelled documents (columns doc_id, quality), chosen by a hash of their id.

    NULL labels and labels without a document are ignored.  Returns None
    unless documents of both labels are left.
    """
    chosen = labels.where("quality is not null and doc_id is not null").select("doc_id", F.col("quality").cast("int").alias("_quality"))
    chosen = chosen.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [x.astype(np.float32).tobytes() for x in _passages(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(own, pa.binary())], names=["label", "passages"])

    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("_quality", "text")
    rows = rows.mapInArrow(run, "label int, passages binary").collect()
    rows.sort(key=lambda r: (r[0], bytes(r[1])))
    label = np.array([r[0] for r in rows], dtype=float)
    if not len(label) or label.min() == label.max():
        return None
    x = [np.frombuffer(r[1], np.float32).reshape(-1, N_FEATURES).astype(float) for r in rows]
    return _train(np.concatenate(x), np.repeat(np.arange(len(x)), [len(m) for m in x]), label)


def score_quality(docs: DataFrame, model: QualityModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id and score (0 to 1, higher is better); 0.5 without a model.

    Every passage of the whole text is read.  NULL and empty texts are scored
    as one passage without words.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                score = np.full(batch.num_rows, 0.5) if model is None else model.forward(*_bags(batch.column(1)))["score"]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score)], names=[id_col, "score"])

    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, score double")
