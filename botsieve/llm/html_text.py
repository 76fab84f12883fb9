"""Main text of web pages by wrapper induction.

Pages of one host share a template.  Each page's tree of blocks is aligned with
the tree of one reference page of its host by simple tree matching: of two
nodes with equal labels, the children are paired in order so that the most
nodes match.  Text that is the same in both places on most pages of the host is
template; text that varies fills the slots and is content.  Elements whose name
or class says that they hold menus, adverts or the like are left out first.  What
a page marks as its article stays whole, even a heading that all articles share.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import text_arrays as ta
from .stored import written

#: Elements that part blocks of text; all others run on within a line.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 "
    "h5 h6 header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul".split()
)

#: Elements that never hold main text.
ASIDE = frozenset("aside button datalist dialog footer form head iframe menu nav noscript object select svg template textarea".split())

#: Elements whose content is not markup.
RAW = frozenset("script style title textarea".split())

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())

#: Names in class, id or role that mark menus, notices, adverts, comments and other company of the text.
MARKS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer header login "
    "masthead menu modal nav navbar navigation newsletter notice popup promo promotion related reply respond share sharing sidebar "
    "signup social sponsor sponsored subscribe toolbar widget".split()
)

#: Words that a marking name may have besides, as in ``ad-box``; with any other word, as in ``has-sidebar``, it marks nothing.
BESIDES = frozenset(
    "area bar block body bottom box button buttons container div form global group inner item items left link links list main outer panel "
    "primary right secondary section site slot top unit wrap wrapper".split()
)

#: A name that ends in one of these marks an element whatever comes before, as in ``reader-comments``, but for the words given here.
ENDINGS = {
    "comments": frozenset({"entry", "has", "no", "with"}),
    "header": frozenset({"article", "content", "entry", "has", "no", "post", "section", "story", "title", "with"}),
    "footer": frozenset({"article", "content", "entry", "has", "no", "post", "section", "story", "with"}),
}

#: Elements that are never left out for their names.
NEVER_NAMED = frozenset("html body main h1 h2 h3 h4 h5 h6".split())

#: A host's text is template if it is constant on this share of its pages, and on three at least; copies of a page count once.
CONSTANT_SHARE, LEAST_PAGES = 0.5, 3

WRAPPER_BYTES = 32 << 20

#: Elements nested deeper than this count as neighbours.
DEEPEST = 200

#: Neighbours aligned at a time, at least: only so many rows of the table of matchings are held besides the first of each lot.
LEAST_LOT = 64

#: Stands for every text of a page that its reference page does not have.
ELSEWHERE = -1

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*+)>""", re.S)
_CUT_OFF = re.compile(r"<[a-zA-Z/!?]")  # a tag that the end of the page cuts off; any other < is text
_NAME_WORDS = re.compile(r"[^\W\d_]+")
_SIZES = re.compile(r"\d+x\d+")
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


@lru_cache(maxsize=1 << 14)
def _marks(name: str) -> bool:
    words = _NAME_WORDS.findall(_SIZES.sub(" ", name))
    if words and words[-1] in ENDINGS and ENDINGS[words[-1]].isdisjoint(words):
        return True
    return not MARKS.isdisjoint(words) and MARKS.union(BESIDES).issuperset(words)


def _is_company(name: str, attributes: str, in_text: bool) -> bool:
    if name in ASIDE or (name == "header" and not in_text):
        return True
    if not attributes or name in NEVER_NAMED:
        return False
    names = " ".join(a or b or c for a, b, c in _NAMED.findall(attributes)).lower().split()
    if name == "article":
        return any(x.startswith("comment") and _marks(x) for x in names)
    return any(map(_marks, names))


def read_page(page: str) -> list[tuple[int, str, str, bool]]:
    """The page's tree of blocks in page order: depth, label, text and whether it can be, or hold, content.

    Elements have no text; each run of text is a node of its own below its
    element.  Missing end tags are made up for; white space is one space.  A
    form or an element with a marking name stays if the page's article is in it.
    """
    nodes: list[tuple[int, str, str, bool]] = []
    # Open block elements and parts to leave out: (name, place in nodes).
    stack: list[tuple[str, int]] = []
    left_out: set[int] = set()
    run: list[str] = []
    articles = at = 0

    def close_run() -> None:
        text = " ".join(html.unescape("".join(run)).split()) if run else ""
        run.clear()
        if text:
            nodes.append((len(stack), "#text", text, True))

    while found := _TAG.search(page, at):
        if found.start() > at:
            run.append(page[at : found.start()])
        at = found.end()
        end, name, attributes = found.groups()
        if not name:
            continue
        name = name.lower()
        if name == "br":
            run.append(" ")
            continue
        if end:
            if any(x[0] == name for x in stack):
                close_run()
                while stack:
                    last = stack.pop()[0]
                    articles -= last in ("article", "main")
                    if last == name:
                        break
            continue
        if name in RAW:
            closing = re.compile(rf"</{name}\b[^>]*>", re.I).search(page, at)
            at = closing.end() if closing else len(page)
            continue
        out = _is_company(name, attributes, articles > 0)
        if name not in BLOCKS and not out:
            continue
        close_run()
        if name in VOID:
            continue
        # A new block ends an open paragraph, a new list item the one before.
        while stack and (stack[-1][0] == "p" and name in BLOCKS or stack[-1][0] == name and name in ("li", "dt", "dd", "option", "tr", "td", "th")):
            stack.pop()
        if out:
            left_out.add(len(nodes))
        stack.append((name, len(nodes)))
        nodes.append((len(stack) - 1, name, "", True))
        articles += name in ("article", "main")
        # Comments and teasers can be articles too, but have no main heading.
        if left_out and (name == "main" or name == "h1" and any(x[0] == "article" for x in stack)):
            left_out.difference_update([i for x, i in stack if x == "form" or x not in ASIDE and x != "header"])
        elif left_out and name == "article":
            left_out.difference_update([i for x, i in stack if x == "form"])
    run.append(_CUT_OFF.split(page[at:], maxsplit=1)[0])
    close_run()
    outside = None
    for i, node in enumerate(nodes) if left_out else ():
        if outside is not None and node[0] <= outside:
            outside = None
        if outside is None and i in left_out:
            outside = node[0]
        if outside is not None:
            nodes[i] = (*node[:3], False)
    return nodes


def _keys(nodes: list[tuple[int, str, str, bool]]) -> list[int]:
    """For each run of text, a number for it and the path to it; 0 for elements."""
    path: list[str] = []
    keys = []
    for depth, label, text, _ in nodes:
        depth = min(depth, DEEPEST)
        del path[depth:]
        if label == "#text":
            keys.append(int.from_bytes(blake2b(f"{'/'.join(path)}\n{text}".encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True) or 1)
        else:
            keys.append(0)
            path += [""] * (depth - len(path)) + [label]
    return keys


class Tree:
    """Nodes of one level with their subtrees; an element with one run of text alone counts as that run."""

    def __init__(self, skeleton: np.ndarray, start: int = 0, stop: int | None = None):
        stop = len(skeleton) if stop is None else stop
        labels, keys, self.below = [], [], []
        at = start
        while at < stop:
            depth, after = skeleton["depth"][at], at + 1
            deeper = np.flatnonzero(skeleton["depth"][after:stop] <= depth)
            after = after + int(deeper[0]) if len(deeper) else stop
            single = after == at + 2 and skeleton["key"][at + 1] != 0
            labels.append(skeleton["label"][at])
            keys.append(skeleton["key"][at + 1] if single else skeleton["key"][at])
            self.below.append(None if single or after == at + 1 else Tree(skeleton, at + 1, after))
            at = after
        self.labels, self.keys = np.array(labels, np.uint32), np.array(keys, np.int64)
        # Equal trees have equal forms.
        forms = b"".join(b"-" if x is None else x.form for x in self.below)
        self.form = blake2b(self.labels.tobytes() + self.keys.tobytes() + forms, digest_size=16).digest()


def _best(one: Tree, two: Tree, first: np.ndarray, start: int, stop: int, known: dict) -> list[np.ndarray]:
    """Sizes of the largest matchings of the neighbours before each from ``start`` to ``stop`` with those before each of ``two``.

    ``first`` is the row for ``start``.  ``known`` keeps what lies below trees of equal form, so alike list items are matched once.
    """
    labels, keys = one.labels[start:stop, None], one.keys[start:stop, None]
    worth = (labels == two.labels[None, :]).astype(np.int64)
    worth += worth * ((keys == two.keys[None, :]) & (keys != 0))
    for i, tree in enumerate(one.below[start:stop]):
        if tree is None:
            continue
        row = (labels[i, 0], tree.form, two.form)
        if row not in known:
            known[row] = np.zeros(len(two.labels), np.int32)
            for j in np.flatnonzero(worth[i]):
                if (other := two.below[j]) is not None:
                    if (pair := (tree.form, other.form)) not in known:
                        known[pair] = int(_lots(tree, other, known)[-1][-1][-1])
                    known[row][j] = known[pair]
        worth[i] += known[row]
    best = [first]
    for each in worth:
        best.append(np.zeros_like(first))
        best[-1][1:] = np.maximum.accumulate(np.maximum(best[-2][1:], best[-2][:-1] + each))
    return best


def _lots(one: Tree, two: Tree, known: dict) -> list[list[np.ndarray]]:
    """The first row of each lot of neighbours, and all rows of the last lot."""
    n = len(one.labels)
    lot = max(LEAST_LOT, math.isqrt(n))
    rows = [[np.zeros(len(two.labels) + 1, np.int64)]]
    for start in range(0, n, lot):
        last = _best(one, two, rows[-1][-1], start, min(start + lot, n), known)
        rows[-1] = last[:1]
        rows.append(last[-1:])
    return [*rows[:-2], last] if n else rows


def match(one: Tree, two: Tree, known: dict | None = None) -> tuple[int, list[int]]:
    """Size of the largest ordered matching of two lists of trees, and the texts that are equal in it."""
    known = {} if known is None else known
    rows, same = _lots(one, two, known), []
    size, lot = int(rows[-1][-1][-1]), max(LEAST_LOT, math.isqrt(len(one.labels)))
    i, j = len(one.labels), len(two.labels)
    while i and j:
        start = (i - 1) // lot * lot
        best = rows.pop()
        if len(best) == 1:
            best = _best(one, two, best[0], start, i, known)
        while i > start and j:
            here, above = best[i - start], best[i - start - 1]
            if here[j] == above[j]:
                i -= 1
            elif here[j] == here[j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                if one.keys[i] and one.keys[i] == two.keys[j]:
                    same.append(int(one.keys[i]))
                if one.below[i] is not None and two.below[j] is not None:
                    same += match(one.below[i], two.below[j], known)[1]
    return size, same


_SKELETON = np.dtype([("depth", "<u2"), ("label", "<u4"), ("key", "<i8")])


def _skeleton(page: str | None) -> tuple[bytes, bytes]:
    """The page's outline, and a hash of its texts that can be content, which copies of a page share."""
    nodes = read_page(page or "")
    out = np.zeros(len(nodes), _SKELETON)
    out["depth"] = [min(n[0], DEEPEST) for n in nodes]
    out["label"] = [int.from_bytes(n[1][:4].encode(), "little") % 2**32 for n in nodes]
    out["key"] = _keys(nodes)
    own = out["key"][np.array([n[3] and n[1] == "#text" for n in nodes], bool)]
    return out.tobytes(), blake2b(own.tobytes(), digest_size=16).digest()


def wrappers(pages: DataFrame) -> DataFrame:
    """For each ``host``, the keys of its constant texts."""
    def outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.slices(batches, "html"):
            outlines, texts = zip(*(_skeleton(x) for x in batch.column("html").to_pylist()))
            yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(outlines, pa.binary()), pa.array(texts, pa.binary())], ["host", "outline", "texts"])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, tuple[Tree, np.ndarray]] = {}
        for batch in batches:
            hosts, keys = [], []
            for host, own, other in zip(*(batch.column(c).to_pylist() for c in ("host", "outline", "reference"))):
                if other not in known:
                    reference = np.frombuffer(other, _SKELETON)
                    known = {other: (Tree(reference), np.unique(reference["key"]))}
                tree, texts = known[other]
                page = np.frombuffer(own, _SKELETON).copy()
                page["key"][~np.isin(page["key"], texts) & (page["key"] != 0)] = ELSEWHERE
                same = set(match(Tree(page), tree)[1])
                hosts += [host] * len(same)
                keys += same
            yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array(keys, pa.int64())], ["host", "key"])

    outlines = pages.select("host", "html").mapInArrow(outline, "host string, outline binary, texts binary")
    outlines = written(outlines.groupBy("host", "texts").agg(F.min("outline").alias("outline")).drop("texts"), "page-outlines")
    # A page of middling length stands for the host: a stub would not hold the template.
    size = F.length("outline")
    hosts = outlines.groupBy("host").agg(F.count("*").alias("pages"), F.percentile_approx(size, 0.5).alias("size")).where(F.col("pages") >= LEAST_PAGES)
    middle = outlines.withColumn("size", size).join(hosts, ["host", "size"]).groupBy("host").agg(F.min("outline").alias("reference"))
    hosts = written(hosts.select("host", "pages").join(middle, "host"), "hosts")
    constant = (
        outlines.join(hosts, "host").select("host", "outline", "reference").mapInArrow(align, "host string, key long")
        .groupBy("host", "key").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_PAGES)
        .join(hosts.select("host", "pages"), "host").where(F.col("n") > CONSTANT_SHARE * F.col("pages"))
    )
    return written(constant.groupBy("host").agg(F.collect_list("key").alias("template")), "wrappers")


def main_text(page: str, template: frozenset[int]) -> str:
    """Blocks of content in page order, an empty line between them.

    They come from the page's articles, from its ``main`` element or from the
    whole page: the first of these that holds most of the content.
    """
    nodes = read_page(page)
    keys = _keys(nodes) if template else [0] * len(nodes)
    blocks: dict[str, list[str]] = {"article": [], "main": [], "": []}
    inside: dict[str, int] = {}
    for (depth, label, text, content), key in zip(nodes, keys):
        if inside:
            inside = {x: top for x, top in inside.items() if depth > top}
        if not content:
            continue
        if label != "#text":
            if label in ("article", "main"):
                inside.setdefault(label, depth)
        elif "article" in inside or key not in template:
            for region in ("", *inside):
                blocks[region].append(text)
    size = {region: sum(map(len, texts)) for region, texts in blocks.items()}
    return "\n\n".join(next(texts for region, texts in blocks.items() if 2 * size[region] > size[""] or not region))


def extract(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page; a null or empty page has an empty text."""
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z][\w+.-]*://([^/?#]*)", 1))
    rows = pages.select("page_id", "url", "html", host.alias("host"))
    known = wrappers(rows)
    size = known.agg(F.sum(F.size("template") * 8 + 64)).first()[0] or 0
    joined = rows.join(F.broadcast(known) if size <= WRAPPER_BYTES else known, "host", "left").select("page_id", "url", "html", "template")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.slices(batches, "html"):
            texts = [main_text(page or "", frozenset(template or ()))
                     for page, template in zip(batch.column("html").to_pylist(), batch.column("template").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return joined.mapInArrow(run, f"page_id {kind}, url string, text string, n_chars long")
