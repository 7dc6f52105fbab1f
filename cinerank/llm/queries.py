"""Corpus jobs over a folder of tables, each a function (spark, data_dir) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm import bpe, decontaminate, fill_middle, licences, minhash, pages, pii, quality, toxicity, vectors, warc
from cinerank.session import work_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component and kept flag of every document."""
    return minhash.near_duplicates(spark, _table(spark, data_dir, "documents"))


def toxic_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity of every document."""
    docs = _table(spark, data_dir, "documents")
    return toxicity.score_severity(docs, toxicity.fit_severity(docs, _table(spark, data_dir, "labels")))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of ids and decoded text of every document."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = bpe.encode_texts(_table(spark, data_dir, "documents"), file)
    return rows.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, places and a digest of personal data in every document."""
    rows = pii.find_personal_data(_table(spark, data_dir, "documents").select("doc_id", "text"))
    rows = rows.select("doc_id", "pii")
    count = lambda kind: F.size(F.filter("pii", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    return rows.select(
        "doc_id",
        *(count(kind) for kind in pii.BASE_KINDS),
        F.sha2(listed(F.filter("pii", lambda x: x["kind"].isin(*pii.BASE_KINDS))), 256).alias("base_sha256"),
        listed("pii").alias("spans"),
    )


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in which items."""
    rows = decontaminate.benchmark_overlap(spark, _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return rows.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt without the fifth of the ids that is held out."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    rows = quality.score_quality(docs, quality.fit_quality(docs, labels.where(~held_out)))
    return rows.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links, component and kept flag of every vector."""
    return vectors.near_duplicate_vectors(spark, _table(spark, data_dir, "embeddings"))


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every paragraph that speaks of a licence, with its family."""
    return licences.find_licences(spark, _table(spark, data_dir, "documents"))


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    rows = pages.extract_text(_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return rows.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def fill_middle_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form and cut lengths of every document's fill-in-the-middle text, with digests of it and of the text restored from it."""
    rows = fill_middle.fill_in_middle(_table(spark, data_dir, "documents"))
    return rows.select(
        *("doc_id", "n", "form", "prefix_chars", "middle_chars"),
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_middle.restored_text("output", "form"), 256).alias("restored_sha256"),
    )


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as read back from a web archive: size and digest of its payload, and which record holds it."""
    archive = warc.write_archive(spark, _table(spark, data_dir, "pages"), work_dir(spark, "page-archive"))
    return warc.archived_payloads(spark, archive).select(
        F.col("id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long").alias("refers_to")
    )
