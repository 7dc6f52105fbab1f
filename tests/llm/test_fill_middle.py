"""Fill-in-the-middle texts against a plain reading of the rule, on texts made up for these tests."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np

from cinerank.llm.fill_middle import BoundarySet, fill_in_middle, restored_text


def _expected(doc_id, text):
    tokens = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[8 * k : 8 * k + 8], 16) for k in range(4))
    n = len(tokens)
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = "".join(tokens[:a]), "".join(tokens[a:b]), "".join(tokens[b:])
    if h4 % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_boundary_set_selects_as_a_sorted_list():
    draw = np.random.default_rng(1)
    sets = {
        "none": [],
        "few": [0, 5, 65535, 65536, 400_000],
        "runs": [*range(10, 30_000), *range(70_000, 200_000)],
        "dense": np.flatnonzero(draw.random(200_000) < 0.4),
        "sparse": np.flatnonzero(draw.random(300_000) < 0.01),
    }
    for name, members in sets.items():
        members = np.asarray(members, dtype=np.int64)
        own = BoundarySet(members)
        assert len(own) == len(members), name
        for k in {0, 1, len(members) // 3, len(members) - 2, len(members) - 1, *range(0, len(members), 997)}:
            if 0 <= k < len(members):
                assert own.select(k) == members[k], (name, k)


def test_texts_are_cut_and_restored(spark):
    draw = random.Random(3)
    texts = ["".join(draw.choices(["word", "é", " ", "\n", "<", ">", "<S", "P>", "漢", "😀", "a-b", "1"], k=draw.randrange(60))) for _ in range(300)]
    texts += [None, "", "x", "<", "has <M> inside", "é" * 70_000 + "a b" * 30_000, "one two " * 20]
    rows = [(k, t, "made up", k) for k, t in enumerate(texts)] + [(3, texts[3], None, None), (None, "no id at all", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, N long").repartition(3)
    out = fill_in_middle(docs).withColumn("restored", restored_text("output", "form"))
    got = sorted((tuple(r) for r in out.collect()), key=repr)
    want = sorted(((i, *_expected(i, t or ""), t or "") for i, t, *_ in rows), key=repr)
    assert got == want
    assert {r[2] for r in got} == {"plain", "psm", "spm"}
    assert fill_in_middle(docs.limit(0)).count() == 0
