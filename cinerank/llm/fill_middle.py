"""Fill-in-the-middle training texts: move a random stretch of each text behind its surroundings.

A text may be cut after any token (a run of letters, or one other character).
Its cut places are kept as a compressed set of integers: blocks of 65,536
positions, each stored as a sorted array, a bitmap or runs, whichever is
smallest, with the number of members before each block.  The place of the
k-th cut is then found by a binary search for its block and a selection
inside that block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.llm import words

MARKERS = ("<P>", "<S>", "<M>")
_BLOCK_BITS = 16
_BITMAP_BYTES = (1 << _BLOCK_BITS) // 8

_LETTER = np.zeros(256, dtype=bool)
_LETTER[65:91] = _LETTER[97:123] = True
_INSIDE_CHARACTER = np.zeros(256, dtype=bool)
_INSIDE_CHARACTER[0x80:0xC0] = True


class _Array:
    """Sorted members as they are: two bytes each."""

    def __init__(self, low: np.ndarray):
        self.low = low.astype(np.uint16)

    def select(self, k: int) -> int:
        return int(self.low[k])


class _Runs:
    """First member of each run of neighbours, and how many members stand before it."""

    def __init__(self, low: np.ndarray, heads: np.ndarray):
        self.first, self.before = low[heads], heads.astype(np.uint16)

    def select(self, k: int) -> int:
        run = int(np.searchsorted(self.before, k, side="right")) - 1
        return int(self.first[run]) + k - int(self.before[run])


class _Bitmap:
    """One bit for each position of the block."""

    def __init__(self, low: np.ndarray):
        bits = np.zeros(1 << _BLOCK_BITS, dtype=np.uint8)
        bits[low] = 1
        self.bytes = np.packbits(bits, bitorder="little")

    def select(self, k: int) -> int:
        upto = np.cumsum(np.bitwise_count(self.bytes), dtype=np.int64)
        at = int(np.searchsorted(upto, k, side="right"))
        left = k - (int(upto[at - 1]) if at else 0)
        inner = np.flatnonzero(np.unpackbits(self.bytes[at : at + 1], bitorder="little"))
        return at * 8 + int(inner[left])


def _container(low: np.ndarray) -> _Array | _Runs | _Bitmap:
    heads = np.flatnonzero(np.concatenate(([True], np.diff(low) != 1)))
    if 4 * len(heads) < min(2 * len(low), _BITMAP_BYTES):
        return _Runs(low, heads)
    return _Array(low) if 2 * len(low) <= _BITMAP_BYTES else _Bitmap(low)


class BoundarySet:
    """A set of positions, given in ascending order, that finds its k-th member."""

    def __init__(self, positions: np.ndarray):
        block = positions >> _BLOCK_BITS
        ends = np.flatnonzero(np.diff(block, append=-1)) + 1
        starts = [0, *ends[:-1]] if len(positions) else []
        low = (positions & ((1 << _BLOCK_BITS) - 1)).astype(np.int32)
        self.blocks = [int(block[a]) for a in starts]
        self.containers = [_container(low[a:b]) for a, b in zip(starts, ends)]
        self.upto = np.asarray(ends if len(positions) else [], dtype=np.int64)

    def __len__(self) -> int:
        return int(self.upto[-1]) if len(self.upto) else 0

    def select(self, k: int) -> int:
        """The k-th smallest member, counted from 0."""
        c = int(np.searchsorted(self.upto, k, side="right"))
        before = int(self.upto[c - 1]) if c else 0
        return (self.blocks[c] << _BLOCK_BITS) + self.containers[c].select(k - before)


def _token_ends(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte positions after which a token ends, over all texts of a slice."""
    ends = np.ones(len(data), dtype=bool)
    letter = _LETTER[data]
    ends[:-1] = ~_INSIDE_CHARACTER[data[1:]] & ~(letter[:-1] & letter[1:])
    ends[offsets[1:][offsets[1:] > offsets[:-1]] - 1] = True
    return np.flatnonzero(ends) + 1


def _rearrange(markers: tuple[str, str, str], plain_percent: int, spm_percent: int):
    prefix_mark, suffix_mark, middle_mark = (m.encode() for m in markers)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            draws = np.stack([batch.column(k).to_numpy() for k in range(1, 5)], axis=1)
            for first, rows, data, offsets in words.slices(batch.column(5)):
                ends = _token_ends(data, offsets)
                at = np.searchsorted(ends, offsets, side="right")
                chars = np.concatenate(([0], np.cumsum(~_INSIDE_CHARACTER[data])))
                out = []
                for k in range(rows):
                    start, end = int(offsets[k]), int(offsets[k + 1])
                    text = data[start:end].tobytes()
                    cuts = BoundarySet(ends[at[k] : at[k + 1]] - start)
                    n = len(cuts)
                    h1, h2, h3, h4 = (int(h) for h in draws[first + k])
                    if not text or h3 % 100 >= 100 - plain_percent or any(m.encode() in text for m in markers):
                        out.append((n, "plain", None, None, text))
                        continue
                    a, b = (cuts.select(u - 1) if u else 0 for u in sorted((h1 % (n + 1), h2 % (n + 1))))
                    prefix, middle, suffix = text[:a], text[a:b], text[b:]
                    sizes = int(chars[start + a] - chars[start]), int(chars[start + b] - chars[start + a])
                    if h4 % 100 < spm_percent:
                        out.append((n, "spm", *sizes, suffix_mark + suffix + prefix_mark + prefix + middle_mark + middle))
                    else:
                        out.append((n, "psm", *sizes, prefix_mark + prefix + suffix_mark + suffix + middle_mark + middle))
                n, form, prefix_chars, middle_chars, output = zip(*out)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, rows),
                        pa.array(n, pa.int64()),
                        pa.array(form, pa.string()),
                        pa.array(prefix_chars, pa.int64()),
                        pa.array(middle_chars, pa.int64()),
                        pa.array(output, pa.binary()).cast(pa.string()),
                    ],
                    names=[batch.schema.names[0], "n", "form", "prefix_chars", "middle_chars", "output"],
                )

    return run


def fill_in_middle(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    seed: int = 1,
    markers: tuple[str, str, str] = MARKERS,
    plain_percent: int = 10,
    spm_percent: int = 20,
) -> DataFrame:
    """One row per document: id, n (tokens), form, prefix_chars, middle_chars and output.

    Two cuts drawn for the document from a hash of seed and id split its text
    into prefix, middle and suffix, any of which may be empty.  The form says
    how they are joined: 'psm' is prefix, suffix, middle, each after its
    marker; 'spm' is suffix, prefix, middle; 'plain' is the text as it was,
    for a drawn share of the documents, for empty texts and for texts that
    hold a marker.  Lengths are in code points, and NULL where nothing was cut.

    A NULL text counts as empty and a NULL id as an empty one.  Rows that repeat
    give repeated rows.  Other columns are dropped.  Markers need a first
    character that does not occur again in them; :func:`restored_text` then
    gives back every text exactly.
    """
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    hashes = [F.conv(F.substring(drawn, 8 * k + 1, 8), 16, 10).cast("long").alias(f"_h{k}") for k in range(4)]
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, *hashes, F.col(text_col).alias("_text")).mapInArrow(
        _rearrange(markers, plain_percent, spm_percent),
        f"`{id_col}` {kind}, n long, form string, prefix_chars long, middle_chars long, output string",
    )


def restored_text(output: Column | str, form: Column | str, markers: tuple[str, str, str] = MARKERS) -> Column:
    """The original text, from the output and its form alone."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))

    def parts(first: str, second: str) -> tuple[Column, Column, Column]:
        a, b = F.instr(output, second), F.instr(output, markers[2])
        start = len(first) + 1
        return (
            F.substring(output, F.lit(start), a - start),
            F.substring(output, a + len(second), b - a - len(second)),
            F.substring(output, b + len(markers[2]), F.length(output)),
        )

    prefix, suffix, middle = parts(markers[0], markers[1])
    psm = F.concat(prefix, middle, suffix)
    suffix, prefix, middle = parts(markers[1], markers[0])
    return F.when(form == "psm", psm).when(form == "spm", F.concat(prefix, middle, suffix)).otherwise(output)
