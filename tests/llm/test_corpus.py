"""Corpus operators against plain Python on small texts made up for these tests."""

from __future__ import annotations

import os
import random
import re
import struct

import numpy as np
from pyspark.sql import functions as F

from cinerank.llm import bpe, decontaminate, licences, minhash, pages, pii, preference, quality, toxicity, vectors

WORDS = [a + b for a in ("lo", "ma", "ti", "re", "su", "no") for b in ("ka", "pe", "ri", "do", "vu", "len")]


def _text(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def _docs(spark, texts):
    rows = [(k, t, f"x{k}") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, id string").repartition(3)


def test_near_duplicates_follow_chains_and_copies(spark):
    base = _text(1, 200).split()
    near = [" ".join(base[:k] + ["changed"] + base[k + 1 :]) for k in (20, 90, 150)]
    docs = _docs(spark, [_text(2, 100), " ".join(near[0].split()), " ".join(base), *near, None, "", "  \n", "one two", "ONE two"])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in minhash.near_duplicates(spark, docs).collect()}
    assert [got[k][1] for k in range(11)] == [0, 1, 1, 1, 1, 1, 6, 7, 8, 9, 9]
    assert got[6] == (0, 6, True) and got[9][0] == 1 and not got[10][2]
    assert minhash.near_duplicates(spark, docs.limit(0)).count() == 0
    kept = minhash.drop_near_duplicates(spark, docs)
    assert kept.columns == docs.columns and {r[0] for r in kept.collect()} == {0, 1, 6, 7, 8, 9}


def test_copies_that_share_four_fifths_are_dropped(spark):
    base = [f"word{k}" for k in range(54)]
    # 45 of 55 shingles are common: 0.82.
    docs = _docs(spark, [" ".join(base), " ".join(base[:25] + ["changed"] + base[26:]), _text(7, 60)])
    assert {r[0] for r in minhash.drop_near_duplicates(spark, docs).collect()} == {0, 2}


def test_rare_shingles_lead_to_every_similar_pair(spark):
    draw, base, texts = random.Random(4), _text(5, 150).split(), ["one", "one two", "ONE"]
    for k in range(60):
        own = base[: 150 - k % 12]
        for _ in range(k % 5):
            own[draw.randrange(len(own))] = f"new{draw.random()}"
        texts.append(" ".join(own))
    sets = []
    for t in texts:
        w = t.lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))})
    pairs = [(a, b) for b in range(len(sets)) for a in range(b)]
    alike = {(a, b) for a, b in pairs if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])}
    docs = _docs(spark, texts).selectExpr("doc_id AS id", "text")
    sides = docs.selectExpr("id", "id AS component", "true AS aside")
    found = {tuple(r) for r in minhash._sharing_rare(spark, sides, docs, 5, 85).collect()}
    assert alike and alike <= found and len(found) < len(pairs) / 2


def test_tokens_equal_those_of_whole_texts(spark):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(file)
    texts = [_text(3, 3000), "", None, "It's <|endoftext|> A<|ENDOFTEXT|>b, É́tÉ!? x　y  ", "x" * 5000 + "é" * 900, "\n \t", "don't. 'S 12,5. a.b."]
    for r in bpe.encode_texts(_docs(spark, texts), file).collect():
        ids = plain.encode(texts[r[0]] or "", add_special_tokens=False).ids
        assert bytes(r["token_ids"]) == struct.pack(f"<{len(ids)}I", *ids), r[0]
        assert r["decoded"] == plain.decode(ids, skip_special_tokens=False)


def test_personal_data_is_placed_checked_and_redacted(spark):
    # Addresses and numbers are made up; the card number is a public test number.
    texts = [
        "é mail a.b@c.example.org@d.org, 10.0.0.256 10.0.0.1", "card 4111 1111 1111 1111 or 4111 1111 1111 1112", "+49 (30) 123456-7 +1", None, "",
        "bank GB82 WEST 1234 5698 7654 32 and GB83 WEST 1234 5698 7654 32", "9" * 3000 + " " + "a" * 3000,
    ]
    docs = _docs(spark, texts)
    got = {r["doc_id"]: [(x["kind"], texts[r["doc_id"]][x["start"] : x["end"]]) for x in r["pii"]] for r in pii.find_personal_data(docs).collect()}
    assert got[0] == [("email", "a.b@c.example.org"), ("ip", "10.0.0.1")]
    assert got[2] == [("phone", "+49 (30) 123456-7")]
    assert got[5] == [("iban", "GB82 WEST 1234 5698 7654 32")]
    assert got[3] == got[4] == got[6] == []
    clean = {r["doc_id"]: r["text"] for r in pii.redact(docs).collect()}
    assert clean[2] == "[PHONE] +1" and clean[3] is None and clean[4] == ""


def test_secrets_are_found_and_other_columns_survive(spark):
    # Tokens and names are made up.
    token = "9f8e7d6c5b4a39281706f5e4d3c2b1a0deadbeef"
    texts = [f'set token = "{token}" here', f"commit {token} of the tree", "password: " + "x" * 40, "api_key=sk-Ab12Cd34Ef56Gh78Ij90 done", "tokens/of/some-long/path/without-numbers"]
    rows = [(k, t, k, f"PII {k}", -k) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _done long, PII string, row long")
    out = pii.redact(docs)
    got = {r["doc_id"]: r for r in out.collect()}
    assert out.columns == docs.columns and all((r["_done"], r["PII"], r["row"]) == (k, f"PII {k}", -k) for k, r in got.items())
    assert got[0]["text"] == 'set token = "[SECRET]" here' and got[3]["text"] == "api_key=[SECRET] done"
    assert all(got[k]["text"] == texts[k] for k in (1, 2, 4))


def test_filters_judge_rows_without_an_id(spark):
    passage = _text(5, 30)
    rows = [(None, passage, 1), (None, _text(6, 40), 2), (3, passage + " more", 3), (4, None, 4), (4, _text(7, 30), 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key long")
    bench = spark.createDataFrame([(1, passage)], "item_id long, text string")
    kept = decontaminate.drop_contaminated(spark, docs, bench)
    assert kept.columns == docs.columns and {r["key"] for r in kept.collect()} == {2, 4, 5}
    bad = [(k, _text(k, 60) + (" you grumbo" if k % 2 else ""), k) for k in range(80)] + [(None, "some grumbo again", 98), (None, "some words again", 99)]
    docs = spark.createDataFrame(bad, "doc_id long, text string, key long")
    labels = spark.createDataFrame([(k, k % 2) for k in range(60)], "doc_id long, toxic int")
    assert {r["key"] for r in toxicity.drop_toxic(spark, docs, labels).collect()} == {*range(0, 80, 2), 99}


def test_benchmark_windows_are_found_as_by_search(spark):
    items = [(1, _text(5, 30)), (1, _text(5, 30)), (2, "Short item here"), (3, None), (4, "...")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    passage = items[0][1].split()
    texts = [_text(6, 50) + " " + " ".join(passage[4:16]).upper(), " ".join(passage[:9]), "a SHORT, item-here b", None, ""]
    got = {r["doc_id"]: (r["n_hit"], r["items"]) for r in decontaminate.benchmark_overlap(spark, _docs(spark, texts), bench).collect()}
    assert got[0][0] >= 12 and got[0][1] == ["1"]
    assert got[1] == (0, []) and got[2] == (3, ["2"]) and got[3] == got[4] == (0, [])
    assert decontaminate.benchmark_overlap(spark, _docs(spark, texts), bench.limit(0)).where("contaminated").count() == 0


def test_preferences_share_one_prompt(spark):
    a, b, c = ("user", "hi"), ("assistant", "yes"), ("assistant", "no")
    schema = "pair_id int, chosen array<struct<role:string,text:string>>, rejected array<struct<role:string,text:string>>"
    rows = spark.createDataFrame([(1, [a, b], [a, c]), (2, [a], [a]), (3, None, [(None, None)]), (4, [a, b, a], [a, b])], schema)
    got = {r["pair_id"]: r for r in preference.format_preferences(rows).collect()}
    assert got[1]["prompt"] == "<|user|>\nhi\n"
    assert [got[1][side][m["start"] : m["end"]] for side in ("chosen", "rejected") for m in got[1][f"{side}_mask"]] == ["yes", "no"]
    assert not got[2]["differs"] and got[3]["n_shared"] == 0 and got[4]["rejected"] == ""


def test_vectors_link_as_by_comparing_all(spark):
    random_ = np.random.default_rng(1)
    x = random_.normal(size=(300, 16))
    x[50:90] = x[0] + random_.normal(size=(40, 16)) * 0.15
    rows = [(k, v.tolist()) for k, v in enumerate(x)] + [(300, None), (301, [0.0] * 16), (302, [float("nan")] * 16)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    want = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    got = {r["vec_id"]: r for r in vectors.near_duplicate_vectors(spark, df, shards=2).collect()}
    assert len(got) == 303 and sum(got[k]["n_links"] for k in range(300)) >= 0.99 * want.sum()
    assert all(got[k]["kept"] and got[k]["n_links"] == 0 for k in (300, 301, 302))


def test_equal_vectors_all_link(spark):
    x = np.random.default_rng(2).normal(size=(60, 16))
    # Equal ones, and some of equal direction whose numbers differ.
    rows = [*x, *[x[0]] * 600, *(x[1] * k for k in range(2, 602))]
    df = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(rows)], "vec_id long, embedding array<double>")
    got = {r["vec_id"]: r for r in vectors.near_duplicate_vectors(spark, df).collect()}
    assert {got[k]["n_links"] for k in (0, 1, *range(60, 1260))} == {600}
    assert {k for k in got if got[k]["kept"]} == set(range(60))


def test_graphs_are_not_copied_for_more_vectors(spark):
    graphs = spark.range(4).select(F.col("id").cast("int").alias("shard"), F.lit(b"graph").alias("graph"))
    copies = set()
    for n in (100, 20_000):
        rows = vectors._past_graphs(spark.range(n).select(F.col("id").alias("key")), graphs, 4)
        rows = rows.select("group", F.isnotnull("graph").alias("first"), F.spark_partition_id().alias("part")).collect()
        assert sum(not r["first"] for r in rows) == 4 * n
        starts = [r for r, before in zip(rows, [None, *rows]) if before is None or (r["group"], r["part"]) != (before["group"], before["part"])]
        assert all(r["first"] for r in starts) and len(starts) == sum(r["first"] for r in rows)
        copies.add(len(starts))
    assert len(copies) == 1


def test_graphs_grow_in_number_with_the_vectors(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(vectors, "work_dir", lambda spark, name: str(tmp_path / name))
    x = np.random.default_rng(3).normal(size=(400, 8))
    df = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate([*x, *x * 1.5])], "vec_id long, embedding array<double>")
    got = vectors.near_duplicate_vectors(spark, df, shard_rows=50).collect()
    assert all(r["n_links"] >= 1 for r in got)
    assert spark.read.parquet(str(tmp_path / "vectors/graphs")).count() == 16


def test_models_tell_held_out_texts_apart(spark):
    # Insults and junk are made up; even ids are learnt, odd ids are judged.
    bad = lambda k: _text(k, 60) + f" you {('grumbo', 'fliptard')[k % 3 > 0]} " + _text(k + 500, 20)
    docs = _docs(spark, [bad(k) if k % 4 < 2 else _text(k, 80) for k in range(160)])
    labels = spark.createDataFrame([(k, int(k % 4 < 2), int(k % 4 < 2)) for k in range(0, 160, 2)], "doc_id long, toxic int, quality int")
    got = toxicity.score_severity(docs, toxicity.fit_severity(docs, labels)).collect()
    assert np.mean([r["toxic"] == (r["doc_id"] % 4 < 2) for r in got]) > 0.95
    junk = _docs(spark, [_text(k, 90) if k % 4 < 2 else "BUY!! " * 60 for k in range(160)])
    got = quality.score_quality(junk, quality.fit_quality(junk, labels)).collect()
    assert np.mean([(r["score"] > 0.5) == (r["doc_id"] % 4 < 2) for r in got]) > 0.95
    odd = quality.score_quality(_docs(spark, [None, ""]), None).collect()
    assert [r["score"] for r in odd] == [0.5, 0.5]


def test_pages_keep_the_article_only(spark):
    part = lambda k: f"<p>{_text(k, 40)}. {_text(k + 1, 30)}, end.</p>"
    page = lambda k: f"<html><head><title>t</title></head><body><nav><a href='/'>home</a></nav><div class='ad'>{_text(k, 8)}</div><article><h1>T {k} &amp; co</h1>{part(k)}{part(k + 9)}</article><footer>&copy; x</footer></body></html>"
    rows = [(k, page(k)) for k in range(60)] + [(60, None), (61, ""), (62, "<" * 50)]
    got = {r[0]: r["text"] for r in pages.extract_text(spark.createDataFrame(rows, "page_id long, html string")).collect()}
    for k in range(60):
        want = [f"T {k} & co", *re.findall(r"<p>(.*?)</p>", page(k))]
        assert got[k] == "\n\n".join(want)
    assert got[60] == got[61] == ""


def test_pages_without_marked_articles_or_with_missing_ends(spark):
    part = lambda k: f"<p>{_text(k, 40)}. {_text(k + 1, 30)}, end.</p>"
    odd = ["<button>go", "<select><option>one", "<div><noscript>on</div>", "<svg><path>", "<template><p>never</p></template>"]
    page = lambda k: f"<html><body><div class='menu'><ul><li><a href='/'>home</a></li><li><a href='/a'>about</a></li></ul></div><div class='content'><h1>T {k}</h1>{part(k)}{odd[k % 5]}{part(k + 9)}</div><div id='footer'><p>imprint</p></div></body></html>"
    rows = spark.createDataFrame([(k, page(k)) for k in range(40)], "page_id long, html string")
    got = {r[0]: r["text"] for r in pages.extract_text(rows).collect()}
    for k in range(40):
        assert all(p in got[k] for p in re.findall(r"<p>([^<]{50,})</p>", page(k))), k
        assert not re.search("home|about|imprint|never|one", got[k]), (k, got[k][-40:])


def test_licence_notices_are_named(spark):
    texts = [_text(k, 60) + "\n" + _text(k + 100, 40) for k in range(40)]
    texts[3] += "\nReleased under the MIT License."
    texts[4] += "\nThe licence of the poet to sing."
    texts[5] = None
    got = {r["doc_id"]: r for r in licences.find_licences(spark, _docs(spark, texts)).collect()}
    assert set(got) == {3, 4} and got[3]["family"] == "mit" and got[3]["confirmed"] and not got[4]["confirmed"]


def test_licence_notices_are_found_without_stems_and_over_lines(spark):
    texts = [_text(k, 60) + ".\n" + _text(k + 100, 40) for k in range(40)]
    short = {3: ("All rights reserved.", "reserved"), 4: ("GPL-3.0-or-later", "gpl"), 5: ("CC BY-SA 4.0", "cc"), 6: ("Apache-Lizenz 2.0", "apache")}
    for k, (notice, _) in short.items():
        texts[k] += "\n" + notice
    wrapped = "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions\nare met:"
    texts[7] += "\n\n" + wrapped
    texts[8] += "\n" + wrapped + "\n" + _text(9, 50)
    got = licences.find_licences(spark, _docs(spark, texts)).collect()
    assert sorted((r["doc_id"], r["family"]) for r in got if r["confirmed"]) == [*((k, f) for k, (_, f) in short.items()), (7, "bsd"), (8, "bsd")]
    assert {r["doc_id"] for r in got} == {3, 4, 5, 6, 7, 8}
