"""Main text of web pages from a tree-structured graphical model over their elements."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
SILENT = set("script style noscript template iframe object svg math canvas textarea select button".split())
#: Silent elements that hold no blocks: a block that starts inside says that their end is missing.
BRIEF = set("iframe object svg math canvas select button".split())
#: Elements whose start ends an open paragraph.
ENDS_PARAGRAPH = set(
    "address article aside blockquote details dialog div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split()
)
SAME_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
TAGS = "article main section div p h1 h2 h3 ul ol li table td tr blockquote pre nav aside header footer form head title body html figure".split()
#: Words of class names, ids and roles that pages give to their parts.
HINTS = [
    "nav|menu|breadcrumb|toolbar", "foot|copyright|legal", "head|banner|masthead|topbar", "side|rail|widget|related|recommend",
    "comment|disqus|repl(?:y|ies)|discussion", r"\bads?\b|advert|sponsor|promo|\bad[-_]", "cookie|consent|notice|popup|modal|newsletter|subscribe|share|social|login|search",
    "article|content|post|entry|story|main|body|text",
]
_HINTS = [re.compile(h) for h in HINTS]
N_FEATURES = len(TAGS) + len(HINTS) + 7


class _Tree(HTMLParser):
    """Block elements as nodes in page order, each text with the node it stands in."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.tags, self.names, self.parents, self.open = ["#page"], [""], [-1], [("#page", 0)]
        self.texts: list[tuple[int, str]] = []
        self.links, self.pending, self.in_link, self.silent = [0], [], 0, ""
        self.unheard: list[str] = []

    def flush(self) -> None:
        text = " ".join("".join(self.pending).split())
        if text:
            self.texts.append((self.open[-1][1], text))
        self.pending = []

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self.silent and not (self.silent in BRIEF and tag in ENDS_PARAGRAPH):
            if tag not in VOID:
                self.unheard.append(tag)
            return
        self.silent = tag if tag in SILENT else ""
        if self.silent:
            self.unheard = []
            return
        if tag in INLINE:
            self.in_link += tag == "a"
            if tag in ("br", "img"):
                self.pending.append(" ")
            return
        self.flush()
        if tag in VOID:
            return
        self.in_link = 0
        ends = {"p"} if tag in ENDS_PARAGRAPH else SAME_ENDS.get(tag)
        if ends:
            for k in range(len(self.open) - 1, 0, -1):
                if self.open[k][0] in ends:
                    del self.open[k:]
                    break
                if self.open[k][0] in ("ul", "ol", "dl", "table", "div", "article", "section", "body"):
                    break
        # Deeper nesting than any page needs stays flat.
        parent = self.open[-1][1]
        self.parents.append(parent)
        self.tags.append(tag)
        self.names.append(" ".join(v for k, v in attrs if v and k in ("class", "id", "role")).lower())
        self.links.append(0)
        self.open.append((tag, len(self.tags) - 1))

    def handle_endtag(self, tag: str) -> None:
        if self.silent:
            if tag in self.unheard:
                del self.unheard[len(self.unheard) - 1 - self.unheard[::-1].index(tag) :]
                return
            if tag == self.silent:
                self.silent = ""
                return
            if all(tag != name for name, _ in self.open):
                return
            # The element around it ends, so the silent one has no end of its own.
            self.silent = ""
        if tag in INLINE:
            self.in_link -= tag == "a" and self.in_link > 0
            return
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k][0] == tag:
                self.flush()
                del self.open[k:]
                self.in_link = 0
                break

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.pending.append(data)
            if self.in_link:
                self.links[self.open[-1][1]] += len(data)


def _parse(html: str | None) -> _Tree:
    tree = _Tree()
    tree.feed(html or "")
    tree.close()
    tree.flush()
    return tree


def _features(tree: _Tree) -> np.ndarray:
    n = len(tree.tags)
    x = np.zeros((n, N_FEATURES))
    chars, marks = np.zeros(n), np.zeros(n)
    for node, text in tree.texts:
        chars[node] += len(text)
        marks[node] += text.count(".") + text.count(",")
    for k, (tag, name) in enumerate(zip(tree.tags, tree.names)):
        if tag in TAGS:
            x[k, TAGS.index(tag)] = 1
        if name:
            for h, hint in enumerate(_HINTS):
                x[k, len(TAGS) + h] = hint.search(name) is not None
    at = len(TAGS) + len(HINTS)
    x[:, at] = 1
    x[:, at + 1] = np.log1p(chars) / 5
    x[:, at + 2] = np.array(tree.links) / np.maximum(chars, 1)
    x[:, at + 3] = chars > 0
    x[:, at + 4] = np.minimum(marks / np.maximum(chars, 1) * 20, 2)
    x[:, at + 5] = chars > 150
    x[:, at + 6] = np.array([p <= 0 for p in tree.parents])
    return x


def _forest(trees: list[_Tree]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features, parents and depths of all nodes of some pages."""
    parents, first = [], 0
    for t in trees:
        own = np.array(t.parents)
        parents.append(np.where(own >= 0, own + first, -1))
        first += len(own)
    parent = np.concatenate(parents)
    depth = np.zeros(len(parent), int)
    for k, p in enumerate(parent.tolist()):
        if p >= 0:
            depth[k] = depth[p] + 1
    return np.concatenate([_features(t) for t in trees]), parent, depth


@dataclass
class PageModel:
    """Weights of a node's own features and potentials between an element and its parent."""

    weights: np.ndarray
    pair: np.ndarray

    def marginals(self, x: np.ndarray, parent: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Chance of every node to be content, and of every state of parent and child, by sum-product.

        Messages go up from the deepest elements, then down from the roots.
        """
        up = np.stack([np.zeros(len(x)), x @ self.weights], axis=1)
        to_parent = np.zeros((len(x), 2))
        levels = np.split(np.argsort(depth, kind="stable"), np.cumsum(np.bincount(depth))[:-1])
        for level in levels[:0:-1]:
            both = up[level][:, None, :] + self.pair[None]
            to_parent[level] = np.logaddexp(both[:, :, 0], both[:, :, 1])
            np.add.at(up, parent[level], to_parent[level])
        whole = up.copy()
        joint = np.zeros((len(x), 2, 2))
        for level in levels[1:]:
            rest = whole[parent[level]] - to_parent[level]
            both = rest[:, :, None] + self.pair[None] + up[level][:, None, :]
            whole[level] = np.logaddexp(both[:, 0], both[:, 1])
            joint[level] = np.exp(both - np.logaddexp(whole[level][:, 0], whole[level][:, 1])[:, None, None])
        chance = 1 / (1 + np.exp(np.clip(whole[:, 0] - whole[:, 1], -500, 500)))
        return chance, joint


#: Parts that pages put around or into an article; the words come from the page itself.
_PARTS = [
    '<div class="comments"><h3>{a}</h3><div class="comment"><p>{b}</p></div></div>', '<section id="comments"><ul><li>{b}</li></ul></section>',
    '<aside class="sidebar"><h3>{a}</h3><p>{b}</p></aside>', '<div class="related"><ul><li><a href="/x">{a}</a></li></ul></div>',
    '<form action="/s"><label>{a}</label><p>{a}</p></form>', '<div class="cookie-notice"><p>{b}</p></div>', '<div class="advert">{b}</div>',
    '<div id="newsletter"><p>{a}</p></div>', '<nav class="breadcrumb"><a href="/">{a}</a></nav>', '<div class="menu"><a href="/">{a}</a></div>',
]
_AROUND = ['<header class="site-header"><div>{a}</div><p>{b}</p></header>', '<div id="footer"><p>{b}</p></div>', '<div class="banner">{b}</div>']
_SHELLS = [("<article>", "</article>"), ("<main>", "</main>"), ('<div class="content">', "</div>"), ('<div id="post">', "</div>"), ("<article><section>", "</section></article>")]


def labelled_pages(pages: list[str]) -> list[tuple[_Tree, np.ndarray]]:
    """Pages with a label for every element, from pages that mark their article.

    The element `article` tells content from the rest.  A second copy of each
    page gets other names for its article and further parts beside and inside
    it, which are labelled as not content.
    """
    out, random = [], np.random.default_rng(3)
    for html in pages:
        whole = re.fullmatch(r"(.*?)<article[^>]*>(.*)</article>(.*)", html, re.S)
        if not whole:
            continue
        before, inner, after = whole.groups()
        said = " ".join(re.sub(r"<[^>]*>|[<>]", " ", inner).split()).split(" ")
        for changed in (False, True):
            shell, left, middle, right = _SHELLS[0], "", "", ""
            if changed:
                shell = _SHELLS[random.integers(len(_SHELLS))]

                def part(kinds: list[str]) -> str:
                    at = int(random.integers(max(1, len(said) - 40)))
                    words = {"a": " ".join(said[at : at + 3]), "b": " ".join(said[at : at + int(random.integers(5, 40))])}
                    return "<i-off>" + kinds[random.integers(len(kinds))].format(**words) + "</i-off>"

                left, middle, right = part(_AROUND + _PARTS), part(_PARTS) + part(_PARTS), part(_AROUND + _PARTS)
            tree = _parse(f"{before}{left}<i-on>{shell[0]}{inner}{middle}{shell[1]}</i-on>{right}{after}")
            label = np.zeros(len(tree.tags), int)
            for k, (tag, p) in enumerate(zip(tree.tags, tree.parents)):
                label[k] = 1 if tag == "i-on" else 0 if tag == "i-off" or p < 0 else label[p]
            # The marks themselves are no elements of the page.
            keep = [k for k, tag in enumerate(tree.tags) if tag not in ("i-on", "i-off")]
            place = {k: i for i, k in enumerate(keep)}

            def real(k: int, tree=tree, place=place) -> int:
                while k >= 0 and k not in place:
                    k = tree.parents[k]
                return place.get(k, -1)

            tree.texts = [(real(k), t) for k, t in tree.texts]
            tree.parents = [real(tree.parents[k]) for k in keep]
            tree.tags, tree.names, tree.links = ([x[k] for k in keep] for x in (tree.tags, tree.names, tree.links))
            out.append((tree, label[keep]))
    return out


def composed_pages(pages: list[str]) -> list[str]:
    """Pages of the usual build around marked articles, filled with words of the given pages."""
    out, random = [], np.random.default_rng(5)
    for html in pages:
        said = " ".join(re.sub(r"<(script|style)\b.*?</\1>|<[^>]*>|[<>]", " ", html, flags=re.S).split()).split(" ")

        def words(low: int, high: int, said=said) -> str:
            size = int(random.integers(low, high))
            at = int(random.integers(max(1, len(said) - size)))
            return " ".join(said[at : at + size])

        menu = "".join(f'<li><a href="/">{words(1, 3)}</a></li>' for _ in range(int(random.integers(3, 8))))
        text = "".join(f"<p>{words(15, 120)}</p>" for _ in range(int(random.integers(2, 7))))
        around = [part.format(a=words(2, 5), b=words(5, 30)) for part in random.choice(_AROUND + _PARTS, 2)]
        out.append(
            f"<html><body><nav><ul>{menu}</ul></nav>{around[0]}<article><h1>{words(3, 10)}</h1>{text}</article>"
            f"{around[1]}<footer><p>{words(4, 20)}</p></footer></body></html>"
        )
    return out


def fit_pages(pages: list[str], steps: int = 250, rate: float = 0.1) -> PageModel:
    """Likelihood ascent on labelled pages; what the labels have less what the marginals expect.

    Where no page marks its article, pages composed of their words are learnt from.
    """
    known = labelled_pages(pages) or labelled_pages(composed_pages([p for p in pages if p]))
    model = PageModel(np.zeros(N_FEATURES), np.zeros((2, 2)))
    if not known:
        return model
    x, parent, depth = _forest([t for t, _ in known])
    label = np.concatenate([y for _, y in known])
    child = np.flatnonzero(parent >= 0)
    seen = np.zeros((2, 2))
    np.add.at(seen, (label[parent[child]], label[child]), 1)
    moments = np.zeros((2, N_FEATURES + 4))
    for t in range(1, steps + 1):
        chance, joint = model.marginals(x, parent, depth)
        slope = np.concatenate([x.T @ (label - chance), (seen - joint.sum(axis=0)).ravel()]) / len(known)
        slope -= 0.002 * np.concatenate([model.weights, model.pair.ravel()])
        moments[0] = 0.9 * moments[0] + 0.1 * slope
        moments[1] = 0.99 * moments[1] + 0.01 * slope**2
        move = rate * (moments[0] / (1 - 0.9**t)) / (np.sqrt(moments[1] / (1 - 0.99**t)) + 1e-8)
        model.weights = model.weights + move[:N_FEATURES]
        model.pair = model.pair + move[N_FEATURES:].reshape(2, 2)
    return model


def extract_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", max_labelled: int = 150) -> DataFrame:
    """Add `text`, the blocks of the main text joined by an empty line; `html_col` is dropped.

    The model learns from at most `max_labelled` pages that mark their
    article, chosen by a hash, or from the words of as many others where none
    does.  Every page is then read whole.
    White space inside a block becomes one space.  A NULL or empty page, and
    one without content, has an empty text.  Other columns stay.
    """
    # Short keys are chosen first, so that no more than the chosen pages reach the driver.
    key, marks = F.xxhash64(id_col, html_col), F.col(html_col).contains("</article>")
    keys = pages.where(F.col(html_col) != "").select((~marks).alias("plain"), key.alias("key")).distinct()
    keys = [tuple(r) for r in keys.orderBy("plain", "key").limit(max_labelled).collect()]
    chosen = [k for plain, k in keys if plain == keys[0][0]]
    read = pages.where(key.isin(chosen)).select(key.alias("key"), F.col(html_col).alias("html")).dropDuplicates(["key"]).orderBy("key")
    model = fit_pages([r["html"] for r in read.collect()] if chosen else [])
    others = [c for c in pages.columns if c not in (html_col, "text")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 200):
                own = batch.slice(first, 200)
                trees = [_parse(h) for h in own.column(own.num_columns - 1).to_pylist()]
                chance = model.marginals(*_forest(trees))[0]
                texts, at = [], 0
                for t in trees:
                    texts.append("\n\n".join(text for node, text in t.texts if chance[at + node] >= 0.5))
                    at += len(t.tags)
                yield pa.RecordBatch.from_arrays([*own.columns[:-1], pa.array(texts, pa.string())], names=[*own.schema.names[:-1], "text"])

    schema = ", ".join(f"`{c}` {pages.schema[c].dataType.simpleString()}" for c in others)
    return pages.select(*others, html_col).mapInArrow(run, f"{schema}, text string")
