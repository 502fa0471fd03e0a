"""Fill-in-the-middle texts: exact round trips and cuts, checked on made-up texts."""

from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from cabmeter.llm.fill_middle import fill_middle, restored_text

TEXTS = [
    None, "", "\n", "a", "one line without an end", "ends here\n", "\n\n\nthree empty lines first", "a\r\nb\x0bc\x85d e\nf",
    "é\nüß\n日本語の行\n😀 four bytes\nplain\n", "日本語" * 500 + "\n" + "x" * 3000, "has <P> inside\nand more", "<M>", "< P >\n<<S\n>",
    "line ñ\n" * 4000, "😀", "a<P", "ends with <\nS>\n<",
]


def documents(spark, texts):
    rows = [(i, t, "spm", 1) for i, t in enumerate(texts * 6)] + [(None, "no id\nhere", "x", 1), (3, "a", "x", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, form string, units int")


def plain_version(doc_id, text, unit):
    """The transformation over Python strings, unit by unit."""
    text = text or ""
    pieces = re.findall(r"[^\n]*\n|[^\n]+", text) if unit == "line" else list(text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    a, b = sorted((h1 % (len(pieces) + 1), h2 % (len(pieces) + 1)))
    if not text or h3 % 100 >= 80 or any(m in text for m in ("<P>", "<S>", "<M>")):
        return (len(pieces), "plain", None, None, text)
    prefix, middle, suffix = ("".join(p) for p in (pieces[:a], pieces[a:b], pieces[b:]))
    form = "spm" if h4 % 100 < 40 else "psm"
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return (len(pieces), form, len(prefix), len(middle), output)


@pytest.mark.parametrize("unit", ["line", "character"])
def test_texts_are_cut_like_plain_strings_and_rebuilt(spark, unit):
    docs = documents(spark, TEXTS)
    filled = fill_middle(docs, unit=unit, percent=80, suffix_first=40)
    got = filled.withColumn("restored", restored_text()).collect()
    want = [(r.doc_id, *plain_version(r.doc_id, r.text, unit), r.text or "") for r in docs.collect()]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_empty_table_and_unknown_unit(spark):
    docs = documents(spark, TEXTS)
    assert fill_middle(docs.where(F.lit(False))).count() == 0
    with pytest.raises(ValueError, match="unknown unit"):
        fill_middle(docs, unit="page")
