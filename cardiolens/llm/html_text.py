"""Main text of web pages by gradient-boosted trees over the nodes of each page.

A page is read into its tree of block elements. Boosted trees judge each node by the size and link
share of its text, its names, depth and siblings; a decoder then picks the most likely reading of
the whole page in which nothing inside a dropped node is kept.

Pages that name their article teach the model. Their nodes are learnt again with the names hidden, so
that pages that name nothing are judged by shape, and with shapes exchanged, so that names count more.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardiolens.llm.scan import slices
from cardiolens.sources.tables import materialise

#: Pages that the model is trained on.
SAMPLE_PAGES = 400
TREES = 12
DEPTH = 4

# Elements that start a new block of text.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search
    section summary table tbody td tfoot th thead tr ul""".split())
# Elements without an end tag; those whose content is never text of the page; and those of them whose content
# is not markup either, so that only their own end tag can end them.
VOID = frozenset("hr br img input meta link base col embed source track wbr area param".split())
HIDDEN = frozenset("""script style title textarea template svg select option button iframe object canvas audio video
    datalist""".split())
RAW = frozenset("script style title textarea".split())
# Open elements that a new one of the same kind ends.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}

# Words in element names, classes, ids and roles that tell what a part of a page is.
ARTICLE_WORDS = frozenset("article articlebody main content maincontent post postbody entry story body text".split())
OTHER_WORDS = frozenset("""ad ads advert adverts advertisement advertising alert aside banner breadcrumb
    breadcrumbs comment comments complementary consent contentinfo cookie cookies disqus footer form gdpr header
    login masthead menu meta modal nav navbar navigation newsletter notice notices notification pager pagination popup
    promo promoted recommended related reply replies respond search share sharing sidebar signup social sponsor
    sponsored subscribe teaser toolbar topbar widget widgets""".split())

TAG = re.compile(r"""<!--.*?(?:-->|\Z) | <(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>
                     | <(/?)([a-zA-Z][^\s/>]*+)([^>]*+)> | <[!?/][^>]*+>""", re.S | re.X)
NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


BLOCK_START = re.compile(rf"<(?:{'|'.join(sorted(BLOCKS))})[\s>/]", re.I)


def hidden_end(source: str, name: str, at: int) -> int:
    """Where the content of a hidden element stops that starts at ``at``.

    That is its end tag. If that is missing, the rest of the page belongs to elements without markup, and others
    stop at the next block of the page, so a forgotten end tag does not take the article with it.
    """
    found = re.compile(rf"<(/{'' if name in RAW else '?'}){name}[\s>/]", re.I).search(source, at)
    if found and found.group(1):
        return found.start()
    block = None if name in RAW else BLOCK_START.search(source, at)
    return block.start() if block else len(source)


class Nodes(NamedTuple):
    """The block elements of some pages, parents before children, and their blocks of text."""

    page: np.ndarray
    parent: np.ndarray    # -1 for the root that every page has
    article: np.ndarray   # named as an article
    other: np.ndarray     # named as something else
    links: np.ndarray     # characters of the node's own text inside links
    block_node: np.ndarray
    blocks: list[str]


def read_pages(pages: list[str | None]) -> Nodes:
    """Read pages as they come: unclosed, unknown and surplus tags are tolerated."""
    page, parent, article, other, links, block_node, blocks = [], [], [], [], [], [], []
    for number, source in enumerate(pages):
        source = source or ""
        open_ = [("", len(parent))]
        page.append(number), parent.append(-1), article.append(False), other.append(False), links.append(0)
        pieces: list[str] = []
        at, in_link = 0, 0

        def flush():
            text = " ".join(html.unescape("".join(pieces)).split())
            pieces.clear()
            if text:
                block_node.append(open_[-1][1])
                blocks.append(text)

        while at < len(source):
            tag = TAG.search(source, at)
            text = source[at:tag.start() if tag else len(source)]
            if text:
                pieces.append(text)
                links[open_[-1][1]] += len(text) * (in_link > 0)
            if not tag:
                break
            at = tag.end()
            closes, name, attributes = tag.group(1, 2, 3) if tag.group(2) else tag.group(4, 5, 6)
            if not name:
                continue
            name = name.lower()
            if name in HIDDEN:
                if not closes and not attributes.endswith("/"):
                    at = hidden_end(source, name, at)
            elif name == "br":
                pieces.append(" ")
            elif name == "a":
                in_link = 0 if closes else 1
            elif name in BLOCKS:
                flush()
                if closes:
                    depth = next((i for i in range(len(open_) - 1, 0, -1) if open_[i][0] == name), 0)
                    if depth:
                        del open_[depth:]
                    continue
                if open_[-1][0] == "p" or open_[-1][0] in ENDED_BY.get(name, ()):
                    open_.pop()
                words = {name}
                for value in NAMES.findall(attributes):
                    words.update(w.lower() for w in WORD.findall(value))
                page.append(number), parent.append(open_[-1][1]), links.append(0)
                article.append(not words.isdisjoint(ARTICLE_WORDS - {"body"} if name == "body" else ARTICLE_WORDS))
                other.append(not words.isdisjoint(OTHER_WORDS))
                if name not in VOID:
                    open_.append((name, len(parent) - 1))
        flush()
    return Nodes(np.array(page, np.int64), np.array(parent, np.int64), np.array(article, bool), np.array(other, bool),
                 np.array(links, np.int64), np.array(block_node, np.int64), blocks)


def levels(parent: np.ndarray) -> list[np.ndarray]:
    """The nodes of each depth, roots first."""
    depth, out = np.zeros(len(parent), np.int64), []
    now = np.flatnonzero(parent < 0)
    while len(now):
        out.append(now)
        depth[now] = len(out)
        below = np.zeros(len(parent), bool)
        below[parent >= 0] = depth[parent[parent >= 0]] == len(out)
        now = np.flatnonzero(below & (depth == 0))
    return out


def features(nodes: Nodes, by_depth: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """A row of features per node, those from names first, and what the page's own names say about it:
    1 within its article, 0 outside, -1 if the page names no article."""
    n = len(nodes.parent)
    size = np.array([len(b) for b in nodes.blocks], np.int64)
    own = np.bincount(nodes.block_node, size, n) if len(size) else np.zeros(n)
    stops = np.array([b.count(".") + b.count(",") for b in nodes.blocks], np.int64)
    total = np.stack([own, nodes.links, np.bincount(nodes.block_node, stops, n) if len(size) else own, np.ones(n)], 1).astype(float)
    for level in by_depth[:0:-1]:
        np.add.at(total, nodes.parent[level], total[level])
    above = np.maximum(nodes.parent, 0)
    inside, among, depth = nodes.article.copy(), nodes.other.copy(), np.zeros(n)
    for i, level in enumerate(by_depth[1:], 1):
        up = above[level]
        depth[level] = i
        # The latest name on the way down counts: an advert within an article is no article.
        named = nodes.article[level] | nodes.other[level]
        inside[level] = np.where(named, nodes.article[level] & ~nodes.other[level], inside[up])
        among[level] = nodes.other[level] | among[up]
    siblings = np.bincount(above[nodes.parent >= 0], minlength=n)[above]
    page_text = total[by_depth[0], 0][nodes.page]
    names = np.stack([nodes.article, nodes.other, inside, among], 1).astype(float)
    shape = np.stack([np.log1p(total[:, 0]), total[:, 1] / np.maximum(total[:, 0], 1), total[:, 2] / np.maximum(total[:, 0], 1),
                      total[:, 0] / total[:, 3], total[:, 0] / np.maximum(page_text, 1), total[:, 0] / np.maximum(total[above, 0], 1),
                      np.log1p(total[above, 0]), total[above, 1] / np.maximum(total[above, 0], 1), depth, siblings], 1)
    told = np.zeros(len(by_depth[0]), bool)
    told[nodes.page[nodes.article & ~nodes.other]] = True
    return np.concatenate([names, shape], 1), np.where(told[nodes.page], inside & ~among, -1)


NAME_FEATURES = 4


def training_nodes(pages: DataFrame) -> DataFrame:
    """Features and label of every node of pages that name their article: as they are, with the names
    hidden, and, where there are names, with another node's shape."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "html"):
                nodes = read_pages(part["html"].to_pylist())
                rows, label = features(nodes, levels(nodes.parent))
                rows, label = rows[label >= 0], label[label >= 0]
                hidden = rows.copy()
                hidden[:, :NAME_FEATURES] = 0
                named = rows[:, :NAME_FEATURES].any(axis=1)
                mixed = rows[named]
                mixed[:, NAME_FEATURES:] = np.random.default_rng(7).permutation(mixed[:, NAME_FEATURES:])
                yield pa.RecordBatch.from_pydict({"row": pa.array([*rows, *hidden, *mixed], pa.list_(pa.float64())),
                                                  "label": np.concatenate([label, label, label[named]]).astype(float)})

    return pages.select("html").mapInArrow(read, "row array<double>, label double")


class NodeJudge:
    """Boosted trees taken out of a fitted model, to be applied to many nodes at once."""

    def __init__(self, model: GBTClassificationModel | None):
        self.trees = []
        if model:
            parts = re.split(r"^ *Tree \d+.*\n", model.toDebugString, flags=re.M)[1:]
            self.trees = [(w, self._grow(iter(p.strip().split("\n")))) for w, p in zip(model.treeWeights, parts)]

    def _grow(self, lines: Iterator[str]):
        """A tree from its printed form: nested (feature, threshold, lower side, upper side), or a number."""
        line = next(lines)
        if "Predict" in line:
            return float(line.split(":")[1])
        feature, threshold = re.search(r"feature (\d+) <= ([^)]+)\)", line).groups()
        lower = self._grow(lines)
        next(lines)  # the line that states the opposite condition
        return int(feature), float(threshold), lower, self._grow(lines)

    def _apply(self, tree, rows: np.ndarray) -> np.ndarray:
        if isinstance(tree, float):
            return np.full(len(rows), tree)
        feature, threshold, lower, upper = tree
        low, out = rows[:, feature] <= threshold, np.empty(len(rows))
        out[low], out[~low] = self._apply(lower, rows[low]), self._apply(upper, rows[~low])
        return out

    def odds(self, rows: np.ndarray) -> np.ndarray:
        """Log odds that each node belongs to the main text. Without a model, names alone decide."""
        if not self.trees:
            return 2 * rows[:, 2] - 4 * rows[:, 3] + 0.5
        return 2 * sum(w * self._apply(tree, rows) for w, tree in self.trees)


def fit_judge(pages: DataFrame, sample_pages: int = SAMPLE_PAGES) -> NodeJudge:
    """Train on ``sample_pages`` pages, picked by a hash of page_id."""
    picked = pages.select("page_id").filter("page_id IS NOT NULL").orderBy(F.xxhash64("page_id"), "page_id").limit(sample_pages)
    rows = materialise(training_nodes(pages.join(F.broadcast(picked), "page_id")), "page-nodes")
    if rows.select("label").distinct().count() < 2:
        return NodeJudge(None)
    data = rows.select("label", array_to_vector("row").alias("features"))
    return NodeJudge(GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=7).fit(data))


def main_nodes(odds: np.ndarray, parent: np.ndarray, by_depth: list[np.ndarray]) -> np.ndarray:
    """The most likely set of main nodes: a page's frame may hold main nodes anywhere, a main node may
    hold dropped ones, and a dropped node holds nothing else."""
    frame, main, dropped = -odds / 2, odds / 2, -odds / 2
    for level in by_depth[:0:-1]:
        up = parent[level]
        np.add.at(dropped, up, dropped[level])
        np.add.at(main, up, np.maximum(main[level], dropped[level]))
        np.add.at(frame, up, np.maximum(main[level], frame[level]))
    kept, framed = main > frame, main <= frame
    for level in by_depth[1:]:
        up = parent[level]
        kept[level] = np.where(kept[up], main[level] > dropped[level], framed[up] & (main[level] > frame[level]))
        framed[level] = framed[up] & ~kept[level]
    return kept


def extract_main_text(pages: DataFrame, judge: NodeJudge) -> DataFrame:
    """The main text of every page, from its whole html: page_id, url and text.

    Character references are decoded, white space within a block becomes one space, and blocks stand on
    lines of their own in page order. A null or empty page, or one without main text, gives an empty text.
    Repeated rows are treated alike.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "html"):
                nodes = read_pages(part["html"].to_pylist())
                by_depth = levels(nodes.parent)
                kept = main_nodes(judge.odds(features(nodes, by_depth)[0]), nodes.parent, by_depth)
                texts: list[list[str]] = [[] for _ in range(len(part))]
                for node, block in zip(nodes.block_node, nodes.blocks):
                    if kept[node]:
                        texts[nodes.page[node]].append(block)
                yield pa.RecordBatch.from_pydict({"page_id": part["page_id"], "url": part["url"],
                                                  "text": pa.array(["\n".join(t) for t in texts], pa.string())})

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string")
