"""Spelling variants against a comparison of all words, on words made up for these tests."""

from __future__ import annotations

import random
import re
from collections import Counter

from cinerank.llm.spelling import near_words, spelling_variants


def _near(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def _vocabulary(seed: int, n: int) -> list[str]:
    """Words of few syllables, so that many share long beginnings and endings."""
    draw, found = random.Random(seed), set()
    while len(found) < n:
        found.add("".join(draw.choices(["an", "ba", "é", "na", "n", "ab", "aa", "x"], k=draw.randrange(1, 7))))
    return sorted(found)


def test_near_words_are_those_of_all_pairs(spark):
    words = _vocabulary(1, 500)
    table = spark.createDataFrame([(w, k) for k, w in enumerate(words)] + [(None, 4)], "word string, n long")
    want = sorted((a, b) for i, a in enumerate(words) for b in words[i + 1 :] if _near(a, b))
    assert len(want) > 500
    # Short lists make most words meet by what is left around an edit, long ones by a gram.
    for max_words in (1, 6, 1000):
        got = sorted((r["a"], r["b"]) for r in near_words(spark, table, max_words).select("a", "b").collect())
        assert got == want, max_words


def test_variants_point_at_their_most_frequent_form(spark):
    draw, words = random.Random(2), _vocabulary(3, 200)
    texts = [" ".join(draw.choices(words, weights=[1 + k**2 for k in range(len(words))], k=400)).upper() + "É 漢ba-NABA_NA9" for _ in range(20)]
    texts += [None, "", "1 2 3", "naïve " * 3, "gerta " * 3 + "gertax " * 7 + "gertaxy " * 20, texts[0]]
    docs = spark.createDataFrame([(k, t, "extra") for k, t in enumerate(texts)], "doc_id long, text string, word string").repartition(4)
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    n = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", (t or "").translate(lower)))
    n = {w: c for w, c in n.items() if c >= 3 and len(w) >= 5}
    near = {w: [x for x in n if x != w and _near(w, x)] for w in n}
    best = {w: min(near[w], key=lambda x: (-n[x], x), default=None) for w in n}
    form = {w: b if b and n[b] >= 2 * n[w] else None for w, b in best.items()}

    def root(w: str) -> str:
        while form[w]:
            w = form[w]
        return w

    want = {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}
    assert {tuple(r) for r in spelling_variants(spark, docs).collect()} == want
    assert any(root(w) != form[w] for w in n if form[w]) and "naïve" in n
    assert spelling_variants(spark, docs.limit(0)).count() == 0
