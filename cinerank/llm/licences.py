"""Licence notices in texts: a paragraph classifier over word n-grams, confirmed by template comparison."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.session import work_dir

#: Licence families and the notices by which texts name them.
TEMPLATES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
        "Apache License 2.0",
        "Apache-2.0",
    ],
    "mit": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "The MIT License (MIT)",
        "SPDX-License-Identifier: MIT",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
        "GNU GPL version 3 or later",
        "GPL-3.0-or-later",
        "GPL-2.0-only",
    ],
    "bsd": [
        "Released under the BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "BSD 3-Clause License",
        "BSD-2-Clause",
    ],
    "cc": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "CC BY-SA 4.0",
        "CC BY 4.0",
    ],
    "reserved": [
        "All rights reserved.",
        "Copyright (c) by the authors. All rights reserved.",
    ],
}
FAMILIES = ["unknown", *TEMPLATES]
#: Text with one of these stems speaks of a licence, even if no family is found.
STEMS = r"(?i)li[cz]en[cçsz]|permission|redistribut|copyright|all rights reserved"
#: A paragraph ends at an empty line and where a line ends with its sentence.
PARAGRAPH_END = r"(?<=[.!?])[ \t\r]*\n\s*|\n[ \t\r]*\n\s*"
SENTENCE_END = r"(?<=[.!?])\s+"
#: Characters and lines in which any template has room, however it is wrapped.
REACH = 2 * max(len(t) for own in TEMPLATES.values() for t in own)
REACH_LINES = max(len(t.split()) for own in TEMPLATES.values() for t in own)


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "), " "), "")


def _alike(words: Column, templates: list[str]) -> Column:
    """The greatest share of a template's words that `words` holds."""
    own = [F.array_distinct(_words(F.lit(t))) for t in templates]
    return F.greatest(*(F.size(F.array_intersect(words, t)) / F.size(t) for t in own))


def _passages(paragraphs: DataFrame) -> DataFrame:
    """Replace `_text` by `passage` and its `words`: each sentence or line of it, and sentences that run over lines.

    A line that does not end its sentence is also read on to the sentence's
    end, as notices are often wrapped.
    """
    lines = paragraphs.withColumn("_lines", F.split("_text", rf"\n|{SENTENCE_END}")).drop("_text")

    def read(line: Column, k: Column) -> Column:
        on = F.substring(F.array_join(F.slice("_lines", k + 1, REACH_LINES), " "), 1, REACH)
        alone = (k + 1 == F.size("_lines")) | line.rlike(r"[.!?]\s*$")
        return F.when(alone, F.array(line)).otherwise(F.array(line, F.split(on, SENTENCE_END, 2)[0]))

    passages = lines.select("*", F.explode(F.flatten(F.transform("_lines", read))).alias("passage")).drop("_lines")
    # Exploded, the words are split once and not again for each use.
    return passages.select("*", F.explode(F.array(_words(F.col("passage")))).alias("words"))


def fit_licences(spark: SparkSession, docs: DataFrame, text_col: str = "text", max_plain: int = 2_000) -> tuple[PipelineModel, float]:
    """A multinomial logistic regression over words and word pairs, and the least chance to trust it.

    Notices are learnt whole and with one word in five left out, plain text
    from the first passages of at most `max_plain` documents.  Half of the
    plain passages are not learnt from: the least chance is set above all
    that families get there, and to one half at least.
    """
    rows = [(k, t) for k, f in enumerate(FAMILIES[1:], 1) for t in TEMPLATES[f]]
    notices = spark.createDataFrame(rows, "label int, text string").select("label", _words(F.col("text")).alias("words"))
    notices = notices.select("label", "words", F.explode(F.sequence(F.lit(0), F.lit(19))).alias("copy"))
    kept = F.filter("words", lambda w: (F.col("copy") == 0) | (F.pmod(F.xxhash64(w, "copy"), F.lit(5)) > 0))
    notices = notices.select("label", kept.alias("words"), F.lit(True).alias("learn"))
    plain = docs.where(F.col(text_col).isNotNull()).select(F.col(text_col).alias("text")).limit(max_plain)
    plain = _passages(plain.select(F.array_join(F.slice(F.split("text", SENTENCE_END), 1, 3), "\n").alias("_text")))
    named = _alike(F.col("words"), [t for own in TEMPLATES.values() for t in own]) >= 0.6
    plain = plain.where(~F.col("passage").rlike(STEMS) & ~named)
    plain = plain.select(F.lit(0).alias("label"), F.slice("words", 1, 60).alias("words"), (F.xxhash64("passage") % 2 == 0).alias("learn"))
    path = f"{work_dir(spark, 'licences')}/paragraphs"
    notices.unionByName(plain).write.parquet(path)
    # The sample is small: one task for each step of the fit.
    known = spark.read.parquet(path).coalesce(1)
    model = Pipeline(
        stages=[
            NGram(n=2, inputCol="words", outputCol="pairs"),
            HashingTF(inputCol="words", outputCol="one", numFeatures=1 << 12, binary=True),
            HashingTF(inputCol="pairs", outputCol="two", numFeatures=1 << 12, binary=True),
            VectorAssembler(inputCols=["one", "two"], outputCol="features"),
            LogisticRegression(maxIter=40, regParam=0.001, family="multinomial"),
        ]
    ).fit(known.where("learn"))
    chance = F.array_max(F.slice(vector_to_array("probability"), 2, len(FAMILIES) - 1))
    most = model.transform(known.where("not learn")).agg(F.max(chance)).first()[0]
    return model, min(max(0.5, most or 0.0), 0.9)


def find_licences(
    spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_alike: float = 0.6
) -> DataFrame:
    """One row per paragraph and licence family that it names: id, paragraph, family, chance, alike and confirmed.

    `paragraph` counts from 0; paragraphs end at empty lines and where a line
    ends with its sentence.  Every sentence and line is classified.  `alike`
    is the greatest share of a template's words, for templates of the family,
    that the passage holds.  A family is `unknown` where its chance is below
    the calibrated one, and confirmed if a template agrees.  Paragraphs of
    unknown family have a row if they hold one of the STEMS.  NULL and empty
    texts have no rows; repeated rows are scanned each; other columns are
    dropped.
    """
    model, least = fit_licences(spark, docs, text_col)
    # Repeated ids stay apart by the place of their row.
    paragraphs = docs.select(F.col(id_col), F.monotonically_increasing_id().alias("_row"), F.col(text_col).alias("_text"))
    paragraphs = paragraphs.select(id_col, "_row", F.posexplode(F.split("_text", PARAGRAPH_END)).alias("paragraph", "_text"))
    passages = _passages(paragraphs).where("size(words) > 0")
    scored = model.transform(passages).withColumn("_chances", F.slice(vector_to_array("probability"), 2, len(FAMILIES) - 1))
    scored = scored.withColumn("chance", F.array_max("_chances"))
    scored = scored.where((F.col("chance") >= least) | F.col("passage").rlike(STEMS))
    best = F.element_at(F.array(*map(F.lit, TEMPLATES)), F.array_position("_chances", F.col("chance")).cast("int"))
    scored = scored.withColumn("family", F.when(F.col("chance") >= least, best).otherwise("unknown"))

    by_family = F.lit(0.0)
    for family, templates in TEMPLATES.items():
        by_family = F.when(F.col("family") == family, _alike(F.col("words"), templates)).otherwise(by_family)
    # Passages of a paragraph overlap, so the one most like a template stands for its family.
    place = ["_row", id_col, "paragraph"]
    found = scored.select(*place, "family", F.struct(by_family.alias("alike"), "chance").alias("top"))
    found = found.groupBy(*place, "family").agg(F.max("top").alias("top"))
    found = found.groupBy(*place).agg(F.collect_list(F.struct("family", "top.chance", "top.alike")).alias("all"))
    known = F.filter("all", lambda x: x["family"] != "unknown")
    found = found.select(id_col, "paragraph", F.explode(F.when(F.size(known) > 0, known).otherwise(F.col("all"))).alias("one"))
    return found.select(id_col, "paragraph", "one.*").withColumn("confirmed", (F.col("family") != "unknown") & (F.col("alike") >= least_alike))
