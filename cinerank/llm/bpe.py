"""Byte-pair encoding and decoding with reuse of content-defined chunks."""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm import words

WINDOW_BYTES, MEAN_CHUNK_BYTES = 16, 512
#: What one task may keep of words and of chunks that it has encoded, in bytes.
WORD_CACHE_BYTES, CHUNK_CACHE_BYTES = 80_000_000, 8_000_000
#: What a cache entry takes besides its bytes.
_ENTRY_BYTES = 150
_SPACE = b" \t\n\r\x0b\x0c"


_SPREAD = (words.mix(np.arange(1, 257, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)


def _cuts(data: np.ndarray) -> np.ndarray:
    """Places where the hash of the last bytes is a multiple of the mean chunk size."""
    if len(data) <= WINDOW_BYTES:
        return np.zeros(0, np.int64)
    # A cyclic polynomial: hashes of two neighbouring runs give that of a run twice as long.
    rolling, width = _SPREAD[data], 1
    while width < WINDOW_BYTES:
        left = rolling[:-width]
        rolling = ((left << np.uint32(width)) | (left >> np.uint32(32 - width))) ^ rolling[width:]
        width *= 2
    return np.flatnonzero(rolling % np.uint32(MEAN_CHUNK_BYTES) == 0) + WINDOW_BYTES


class _Encoder:
    """Encodes texts from chunks; each distinct chunk is encoded once while it is kept."""

    def __init__(self, tokenizer_json: str):
        # A task has one core; threads for batches of a few words cost more than they save.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        tokens = [(self.tokenizer.id_to_token(k) or "").encode() + b" " for k in range(self.tokenizer.get_vocab_size())]
        self.token_bytes = np.frombuffer(b"".join(tokens), dtype=np.uint8)
        self.token_ends = np.cumsum([len(t) for t in tokens])
        self.words: dict[bytes, bytes] = {}
        self.stems: dict[bytes, bytes] = {}
        self.chunks: dict[bytes, tuple[bytes, bytes, bytes | None]] = {}
        self.word_bytes = self.chunk_bytes = 0

    def learn(self, parts: list[bytes]) -> None:
        """Have the ids of these stretches without white space in `words`."""
        if self.word_bytes >= WORD_CACHE_BYTES:
            self.words.clear()
            self.stems.clear()
            self.word_bytes = 0
        new = {raw: self.split(raw) for raw in parts if raw not in self.words}
        stems = list({stem for own in new.values() for stem in own if stem not in self.stems})
        if stems:
            coded = self.tokenizer.encode_batch_fast([x.decode("utf-8", "replace") for x in stems], add_special_tokens=False)
            for stem, one in zip(stems, coded):
                self.stems[stem] = ids = array("I", one.ids).tobytes()
                self.word_bytes += len(stem) + len(ids) + _ENTRY_BYTES
        for raw, own in new.items():
            self.words[raw] = ids = self.stems[own[0]] if len(own) == 1 else b"".join([self.stems[x] for x in own])
            self.word_bytes += len(raw) + len(ids) + _ENTRY_BYTES

    @staticmethod
    def split(raw: bytes) -> tuple[bytes, ...]:
        """Case does not matter but in special tokens, and a mark at the end is a token apart from letters."""
        if b"<|" in raw:
            return (raw,)
        plain = raw.lower()
        if len(plain) > 1 and plain[-1] in b".,!" and plain[-2:-1].isalpha():
            return plain[:-1], plain[-1:]
        return (plain,)

    def chunk(self, raw: bytes) -> tuple[bytes, bytes, bytes | None]:
        """The bytes before the first white space, the ids of what lies between, and the bytes after the last.

        Only what lies between is final.  Without white space the whole chunk
        is the first part and the last is None.
        """
        got = self.chunks.get(raw)
        if got is None:
            parts = raw.split()
            if not parts:
                got = b"", b"", b"" if raw else None
            else:
                head = b"" if raw[:1] in _SPACE_SET else parts.pop(0)
                if len(head) == len(raw):
                    got = head, b"", None
                else:
                    tail = b"" if raw[-1:] in _SPACE_SET or not parts else parts.pop()
                    own = list(map(self.words.get, parts))
                    if None in own:
                        self.learn(parts)
                        own = list(map(self.words.get, parts))
                    got = head, b"".join(own), tail
            if self.chunk_bytes >= CHUNK_CACHE_BYTES:
                self.chunks.clear()
                self.chunk_bytes = 0
            self.chunks[raw] = got
            self.chunk_bytes += len(raw) + len(got[1]) + 2 * _ENTRY_BYTES
        return got

    def ids(self, raw: bytes, cuts: list[int]) -> bytes:
        """Join the chunks; a word that a cut went through is encoded again as a whole."""
        ids, open_word = [], []

        def close() -> None:
            joint = b"".join(open_word)
            if joint:
                if joint not in self.words:
                    self.learn([joint])
                ids.append(self.words[joint])

        for a, b in zip([0, *cuts], [*cuts, len(raw)]):
            head, own_ids, tail = self.chunk(raw[a:b])
            open_word.append(head)
            if tail is None:
                continue
            close()
            ids.append(own_ids)
            open_word = [tail]
        close()
        return b"".join(ids)

    def decoded(self, ids: bytes) -> bytes:
        """The tokens of the ids, each followed by a blank."""
        ids = np.frombuffer(ids, dtype=np.uint32)
        ends = self.token_ends[ids]
        sizes = ends - np.where(ids > 0, self.token_ends[ids.astype(np.int64) - 1], 0)
        upto = np.cumsum(sizes)
        return self.token_bytes[np.repeat(ends - upto, sizes) + np.arange(upto[-1] if len(upto) else 0)].tobytes()


_SPACE_SET = {bytes([c]) for c in _SPACE}
#: Upper and lower case, marks after letters and digits, accents, other scripts and special tokens.
_PROBES = ("The CAT sat, didn't it? Yes! No. 3.14, x.", "É́tÉ straße\t漢字かな  a-b_c's", "end.<|endoftext|> more...")


def _check_tokenizer(tokenizer_json: str) -> None:
    """Fail early where ids of single words would not add up to those of the text."""
    encoder = _Encoder(tokenizer_json)
    for text in _PROBES:
        plain = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        ids = encoder.ids(text.encode(), [])
        if ids != array("I", plain).tobytes() or encoder.decoded(ids)[:-1].decode() != encoder.tokenizer.decode(plain, skip_special_tokens=False):
            raise ValueError("this tokenizer does not split at white space and marks, heeds case, or has a decoder")


def _encode(tokenizer_json: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(tokenizer_json)
        for batch in batches:
            for first, rows, data, offsets in words.slices(batch.column(batch.num_columns - 1)):
                cuts = _cuts(data)
                ids = []
                at = np.searchsorted(cuts, offsets, side="right")
                for k in range(rows):
                    start, end = int(offsets[k]), int(offsets[k + 1])
                    inner = [int(c) - start for c in cuts[at[k] : at[k + 1]] if c < end]
                    ids.append(encoder.ids(data[start:end].tobytes(), inner))
                own = batch.slice(first, rows)
                decoded = pa.array([encoder.decoded(x)[:-1] for x in ids], pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays(
                    [*own.columns[:-1], pa.array(ids, pa.binary()), decoded], names=[*own.schema.names[:-1], "token_ids", "decoded"]
                )

    return run


def encode_texts(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, token_ids (little-endian unsigned 32-bit integers) and decoded.

    Texts are cut where a rolling hash of their own bytes says so, so equal
    passages give equal chunks wherever they stand, and a task encodes each of
    them once.  A cut can go through a word; such a word is encoded again as a
    whole, as white space is the only place that no token and no normalisation
    crosses.  Token ids and decoded text are those of the tokenizers library
    for the whole text, without added special tokens.

    The tokenizer file must split at white space and at marks after letters,
    ignore case and have no decoder; a few texts are compared with the library
    first, and a difference raises a ValueError.  NULL and empty texts have no
    tokens.  Other columns are dropped.
    """
    with open(os.path.expandvars(tokenizer_file), encoding="utf-8") as f:
        tokenizer_json = f.read()
    _check_tokenizer(tokenizer_json)
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), F.col(text_col).alias("_text")).mapInArrow(
        words.released(_encode(tokenizer_json)), f"`{id_col}` {kind}, token_ids binary, decoded string"
    )
