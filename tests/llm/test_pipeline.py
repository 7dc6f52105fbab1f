"""The whole corpus pipeline on a few documents made up for this test."""

from __future__ import annotations

import os
import random

import corpus_pipeline
from tokenizers import Tokenizer

WORDS = [a + b for a in ("lo", "ma", "ti", "re", "su", "no") for b in ("ka", "pe", "ri", "do", "vu", "len")]


def _text(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def test_clean_documents_pass_all_stages(spark, tmp_path):
    # Insults, addresses and tokens are made up.
    texts = {k: _text(k, 80) + (" you grumbo" if k % 4 == 3 else "") for k in range(120)}
    texts |= {200: texts[0] + " more", 201: texts[4], 202: _text(500, 30) + " " + _text(900, 20), 203: "write to a.b@example.org", 204: None, 205: "", 206: None}
    docs = spark.createDataFrame([(k, t, "xx", "src", len(t or "")) for k, t in texts.items()], "doc_id long, text string, lang string, source string, n_chars long")
    labels = spark.createDataFrame([(k, 1, int(k % 4 == 3)) for k in range(0, 100)], "doc_id long, quality int, toxic int")
    bench = spark.createDataFrame([("q", _text(900, 20))], "item_id string, text string")
    for name, table in {"documents": docs, "labels": labels, "benchmark": bench}.items():
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    got = {r["doc_id"]: r["decoded"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(got) == {k for k in range(120) if k % 4 != 3} | {203, 204, 205, 206}
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert got[203] == plain.decode(plain.encode("write to [EMAIL]", add_special_tokens=False).ids, skip_special_tokens=False)


def test_stages_keep_the_columns_of_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), small_dir).columns == docs.columns, name
