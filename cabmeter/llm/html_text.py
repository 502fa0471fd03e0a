"""Main text of web pages by consensus of each host's pages.

Every page scores its containers by the prose they hold.  Containers go by
their path of tags and classes with numbers left out, and the pages of a host
vote on these paths in Spark.  A second pass then takes the text from the
winning path, so a page with little prose of its own is read like its
neighbours.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmeter.llm.common import written

#: Where a comment, a declaration or a tag starts.
TAG_START = re.compile(r"<(?:[!?]|/?[a-zA-Z])")
_OTHERS = r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)"
TAG = re.compile(_OTHERS + r"((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>", re.S)
UNQUOTED_TAG = re.compile(_OTHERS + r"([^>]*)>", re.S)
ATTRIBUTE = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Elements whose text is never part of a page's prose.
SKIPPED = {"script", "style", "noscript", "template", "iframe", "svg", "textarea", "select", "title", "object", "canvas"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that run within a line of text.
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q",
    "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
#: Characters of a block from which it can be prose.
SENTENCE = 60
CONTAINERS = {"article", "body", "div", "main", "section", "td"}
#: Elements, and words in classes, ids and roles, that mark what surrounds an article.
SURROUNDING = {"nav", "header", "footer", "aside", "form", "menu", "button", "dialog"}
SURROUNDING_WORDS = SURROUNDING | {
    "ad", "ads", "advert", "advertisement", "adverts", "alert", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "complementary",
    "consent", "contentinfo", "cookie", "cookies", "disqus", "gdpr", "login", "masthead", "modal", "navbar", "navigation", "newsletter",
    "notice", "notification", "pagination", "popup", "promo", "promotion", "related", "replies", "reply", "search", "share", "sidebar",
    "signup", "skip", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}


class Page:
    """A page's blocks of prose and the tree of its paths.

    Elements with the same path (tags and classes, from the root) share a
    node.  ``parent`` and ``label`` describe the nodes; ``outer`` leads from a
    container to the one around it, -1 at the top.  ``blocks`` are in page
    order, each with its innermost container.
    """

    def __init__(self, html: str):
        self.parent: list[int] = []
        self.label: list[str] = []
        self.known: dict[tuple[int, str], int] = {}
        self.outer: dict[int, int] = {}
        self.blocks: list[tuple[int, str]] = []
        self._read(html)

    def _node(self, parent: int, label: str) -> int:
        node = self.known.setdefault((parent, label), len(self.label))
        if node == len(self.label):
            self.parent.append(parent)
            self.label.append(label)
        return node

    def _read(self, html: str) -> None:
        stack: list[tuple[str, int, bool, int]] = []  # tag, node, within surroundings, innermost container
        opened: Counter = Counter()
        pending: list[str] = []
        at, size, tag_pattern = 0, len(html), TAG

        def flush() -> None:
            if pending:
                text = " ".join(unescape("".join(pending)).split())
                if text and not (stack and stack[-1][2]):
                    self.blocks.append((stack[-1][3] if stack else -1, text))
                pending.clear()

        def close(tag: str) -> None:
            while stack:
                last = stack.pop()[0]
                opened[last] -= 1
                if last == tag:
                    return

        while at < size:
            start = TAG_START.search(html, at)
            if not start or html.find(">", start.start()) < 0 and not html.startswith("<!--", start.start()):
                pending.append(html[at:])
                break
            match = tag_pattern.match(html, start.start())
            if not match:
                # A quotation mark is never closed: from here on, marks no longer hide the end of a tag.
                tag_pattern = UNQUOTED_TAG
                match = tag_pattern.match(html, start.start())
            if match.start() > at:
                pending.append(html[at : match.start()])
            at = match.end()
            if not match[2]:
                continue
            tag = match[2].lower()
            if tag not in INLINE:
                flush()
            if match[1]:
                if opened[tag]:
                    close(tag)
                continue
            if tag in SKIPPED:
                end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(html, at)
                at = end.end() if end else size
                continue
            if tag in VOID or match[3].endswith("/") and tag not in CONTAINERS:
                continue
            if tag not in INLINE and opened["p"]:
                close("p")
            if tag in ("li", "td", "th", "tr", "dt", "dd", "option") and stack and stack[-1][0] == tag:
                close(tag)
            named = {k.lower(): a or b or c for k, a, b, c in ATTRIBUTE.findall(match[3])} if match[3] else {}
            words = set(re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", " ".join(named.values())).lower()))
            _, node, around, container = stack[-1] if stack else ("", -1, False, -1)
            node = self._node(node, ".".join([tag, *sorted(re.sub(r"\d+", "", named.get("class", "")).split())]))
            around = around or tag in SURROUNDING or tag not in ("html", "body", "main", "article") and bool(words & SURROUNDING_WORDS) or bool(words & {"comment", "comments"})
            if tag in CONTAINERS:
                self.outer[node], container = container, node
            stack.append((tag, node, around, container))
            opened[tag] += 1
        flush()

    def tag(self, node: int) -> str:
        return self.label[node].partition(".")[0]

    def path(self, node: int) -> str:
        labels = []
        while node >= 0:
            labels.append(self.label[node])
            node = self.parent[node]
        return "/".join(reversed(labels))

    def find(self, path: str) -> int:
        """The node of a path, or -1."""
        node = -1
        for label in path.split("/"):
            node = self.known.get((node, label), -1)
            if node < 0:
                break
        return node

    def under(self, container: int) -> list[str]:
        """Texts of the blocks within a container."""
        inside = {-1: False}
        for node, outer in self.outer.items():  # outer containers come first
            inside[node] = node == container or inside[outer]
        return [text for node, text in self.blocks if inside[node]]

    def best_container(self) -> int:
        """The container that holds the page's article, or -1 without any.

        A container scores the prose it holds: in full for the innermost, a
        third for each one farther out.  The best one gives way to the
        container around it, short of the body, if that adds little (a heading
        or a lead) or mostly prose (an article in several parts), or is the
        article element itself.  The main element counts as one unless an
        article lies within it.
        """
        scores, prose, sentences = (dict.fromkeys(self.outer, 0.0) for _ in range(3))
        for node, text in self.blocks:
            if node >= 0:
                scores[node] += len(text)
                prose[node] += len(text)
                if len(text) >= SENTENCE and re.search(r"[.!?\u3002\uff01\uff1f]", text):
                    sentences[node] += len(text)
        for node, outer in reversed(self.outer.items()):
            if outer >= 0:
                scores[outer] += scores[node] / 3
                prose[outer] += prose[node]
                sentences[outer] += sentences[node]
        highest = max(scores.values(), default=0.0)
        best = max((n for n, x in scores.items() if x == highest > 0), key=self.path, default=-1)
        outer, whole = best, best >= 0 and self.tag(best) in ("article", "main")
        while outer >= 0 and (outer := self.outer[outer]) >= 0:
            tag = self.tag(outer)
            # Whether sentences make up most of what it adds, rather than headings, labels and links.
            adds_prose = 2 * (sentences[outer] - sentences[best]) > prose[outer] - prose[best]
            if tag == "article" or tag == "main" and not whole or tag != "body" and (
                prose[outer] <= 1.25 * prose[best] or not whole and adds_prose
            ):
                best = outer
            whole = whole or tag in ("article", "main")
        return best


def article_path(html: str) -> str | None:
    """The path of the container that holds a page's article."""
    page = Page(html)
    best = page.best_container()
    return page.path(best) if best >= 0 else None


def main_text(html: str, agreed: str | None) -> str:
    """Return the prose under the agreed path, or under the page's own best container if it lacks that path."""
    page = Page(html)
    texts = page.under(page.find(agreed)) if agreed else []
    if not texts:
        best = page.best_container()
        texts = page.under(best) if best >= 0 else [text for _, text in page.blocks]
    return " ".join(texts)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url``, ``text`` and ``n_chars`` for every row of ``pages``.

    White space within a block becomes one space, and blocks are joined by one
    space.  A null or empty html gives an empty text.  Pages whose url is null
    or has no host vote together.  Repeated rows are returned as often as they
    occur; other columns are ignored.
    """
    source = pages.select(
        "page_id", "url", F.coalesce("html", F.lit("")).alias("html"),
        F.coalesce(F.lower(F.try_parse_url("url", F.lit("HOST"))), F.lit("")).alias("host"),
    )

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes = Counter((host, article_path(html)) for host, html in zip(*(c.to_pylist() for c in batch.columns)))
            yield pa.record_batch([
                pa.array([h for h, _ in votes], pa.string()), pa.array([p for _, p in votes], pa.string()), pa.array(votes.values(), pa.int64()),
            ], ["host", "path", "votes"])

    votes = source.select("host", "html").mapInArrow(vote, "host string, path string, votes long").where("path is not null")
    tally = votes.groupBy("host", "path").agg(F.sum("votes").alias("votes"))
    agreed = written(tally.groupBy("host").agg(F.max_by("path", F.struct("votes", "path")).alias("path")), "host-paths")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h, p) for h, p in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    joined = source.join(agreed, "host", "left").select("page_id", "url", "html", "path")
    kind = dict(pages.dtypes)
    return joined.mapInArrow(extract, f"page_id {kind['page_id']}, url {kind['url']}, text string, n_chars long")
