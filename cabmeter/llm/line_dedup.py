"""Removal of site boilerplate: lines that many pages of one host share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabmeter.llm.common import fresh, written


#: Characters at each end of a line by which near copies of a page are known.
END_CHARS = 16
#: Lines at the top and at the bottom of a page that can be its header and footer.
OUTER = 2
#: Headers and footers stand there on this share of their pages.
MOSTLY = 0.8


def boilerplate_lines(
    pages: DataFrame, max_ratio: float = 0.1, min_pages: int = 10, outer_ratio: float = 0.002, min_outer_pages: int = 3
) -> DataFrame:
    """Return per ``host`` the hashes of its boilerplate ``lines``.

    ``pages`` has columns ``host`` and ``text``.  A line is boilerplate if at
    least ``min_pages`` pages and over ``max_ratio`` of all pages of the host
    contain it, however often within a page.  For headers and footers, which
    nearly always stand at the top or bottom, ``min_outer_pages`` and
    ``outer_ratio`` are enough; a short sentence that texts share by chance
    stands anywhere.  Only pages with lines between top and bottom tell the
    two apart, so no other pages count for these two.  Pages with equal texts count as one page, and so do near
    copies together.  White space around a line does not count, and blank lines
    are never boilerplate.  Both ratios bound the number of such lines of a
    host, however many pages it has.
    """
    pages = _weighted(pages)
    sizes = pages.groupBy("host").agg(F.sum("weight").alias("pages"))
    lines = pages.select("host", "weight", "outer", F.explode("keys").alias("line"))
    # Weight of the pages that show where a line stands, and of those where it stands at the top or bottom.
    telling, at_edge = F.size("outer") > 0, F.array_contains("outer", F.col("line"))
    counts = lines.groupBy("host", "line").agg(
        F.sum("weight").alias("count"), *[F.sum(F.when(c, F.col("weight")).otherwise(0.0)).alias(n) for c, n in ((telling, "placed"), (at_edge, "outer"))]
    )

    def shared(least: int, ratio: float, count: str = "count") -> Column:
        return (F.col(count) > least - 1e-6) & (F.col(count) > ratio * F.col("pages") + 1e-6)

    edging = F.col("outer") >= MOSTLY * F.col("placed")
    common = counts.where(F.col("count") > min(min_pages, min_outer_pages) - 1e-6).alias("c").join(
        sizes.alias("s"), F.expr("c.host <=> s.host") & (shared(min_pages, max_ratio) | edging & shared(min_outer_pages, outer_ratio, "placed"))
    )
    return common.groupBy("c.host").agg(F.collect_set("line").alias("lines"))


def _weighted(pages: DataFrame) -> DataFrame:
    """Return ``host``, line ``keys``, the ``outer`` ones and ``weight`` of every distinct text; near copies share a weight of about one.

    Pages without lines between their top and bottom have no ``outer`` ones.

    A page with hardly any line ends of its own is a near copy, and the least
    common of the ends it shares tells how many such copies there are.
    """
    bare = F.filter(F.transform(_lines("text"), _bare), lambda x: x != "")
    ends = F.flatten(F.transform("bare", lambda x: F.array(
        F.xxhash64("host", F.lit(0), F.left(x, F.lit(END_CHARS))), F.xxhash64("host", F.lit(1), F.right(x, F.lit(END_CHARS)))
    )))
    texts = pages.select("host", F.xxhash64("host", "text").alias("page"), bare.alias("bare")).select(
        "host", "page", F.array_distinct(F.transform("bare", lambda x: F.xxhash64(x))).alias("keys"),
        F.transform(
            F.filter("bare", lambda _, i: (F.size("bare") > 2 * OUTER) & ((i < OUTER) | (i >= F.size("bare") - OUTER))), lambda x: F.xxhash64(x)
        ).alias("outer"),
        F.array_distinct(ends).alias("ends"),
    )
    texts = written(texts.dropDuplicates(["page"]), "distinct-pages")
    each = texts.select("page", F.explode("ends").alias("end"))
    shared = each.groupBy("end").agg(F.count("*").alias("n")).where("n > 1")
    found = each.join(shared, "end").groupBy("page").agg(F.sort_array(F.collect_list("n")).alias("n"))
    place = F.expr("int((size(ends) + 2) / 6) - size(ends) + size(n)")
    weight = F.when(place >= 0, 1 / F.get("n", place))
    return texts.join(found, "page", "left").select("host", "keys", "outer", F.coalesce(weight, F.lit(1.0)).alias("weight"))


def drop_boilerplate(
    docs: DataFrame, host: str | Column = "source", text: str = "text", max_ratio: float = 0.1, min_pages: int = 10,
    outer_ratio: float = 0.002, min_outer_pages: int = 3,
) -> DataFrame:
    """Return ``docs`` without the boilerplate lines of each host, and ``lines_removed``.

    Every row stays, even one that loses all its lines.  Texts without
    boilerplate stay exactly as they are; a null text stays null.  Rows with a
    null host count as one host.  A column ``n_chars`` is brought up to date.
    If ``docs`` has a column ``lines_removed``, the new one gets a trailing
    underscore.
    """
    host = F.col(host) if isinstance(host, str) else host
    pages = docs.select(host.alias("host"), F.col(text).alias("text"))
    found = written(boilerplate_lines(pages, max_ratio, min_pages, outer_ratio, min_outer_pages), "boilerplate")
    site, lines, kept, removed = (fresh(docs, c) for c in ("host_of_lines", "boilerplate", "kept_lines", "lines_removed"))
    joined = docs.join(found.toDF(site, lines), host.eqNullSafe(F.col(site)), "left")
    marked = joined.withColumn(
        kept,
        F.when(
            F.col(lines).isNotNull(),
            F.filter(_lines(text), lambda x: ~F.coalesce(F.array_contains(F.col(lines), _key(x)), F.lit(False))),
        ),
    ).withColumn(removed, F.coalesce(F.size(_lines(text)) - F.size(kept), F.lit(0)))
    values = {c: F.col(f"`{c}`") for c in docs.columns}
    values[text] = F.when(F.col(removed) > 0, F.array_join(kept, "\n")).otherwise(F.col(text))
    if "n_chars" in values:
        length = F.char_length(values[text]).cast(docs.schema["n_chars"].dataType)
        values["n_chars"] = F.when(F.col(removed) > 0, length).otherwise(F.col("n_chars"))
    return marked.select(*[v.alias(c) for c, v in values.items()], removed)


def _lines(text: str) -> Column:
    return F.split(F.col(text), "\n", -1)


def _key(line: Column) -> Column:
    """A line's hash without its outer white space; null for blank lines."""
    bare = _bare(line)
    return F.when(bare != "", F.xxhash64(bare))


def _bare(line: Column) -> Column:
    return F.regexp_replace(line, r"^\s+|\s+$", "")
