"""Fill-in-the-middle training texts: a document cut in three, with the middle moved to the end.

Cuts fall between units (lines or characters) and are made on UTF-8 bytes.  A
sparse index holds only the characters of more than one byte, so positions in
code points and in bytes convert by a binary search, and by plain arithmetic
where a text is ASCII.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabmeter.llm.text_batches import small_batches, utf8
from cabmeter.session import ship_code

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKERS = (PREFIX, SUFFIX, MIDDLE)


class CharacterIndex:
    """Converts between byte and code-point positions of UTF-8 data.

    Stores, for characters of several bytes only, where they start and how
    many bytes beyond one per character have gone by.
    """

    def __init__(self, data: np.ndarray):
        self.bytes = np.flatnonzero(data >= 0xC0)
        lead = data[self.bytes]
        self.excess = np.concatenate(([0], np.cumsum(1 + (lead >= 0xE0) + (lead >= 0xF0), dtype=np.int64)))
        self.characters = self.bytes - self.excess[:-1]

    def to_bytes(self, characters: np.ndarray) -> np.ndarray:
        return characters + self.excess[np.searchsorted(self.characters, characters)]

    def to_characters(self, positions: np.ndarray) -> np.ndarray:
        """Code points before byte ``positions``, which must lie between characters."""
        return positions - self.excess[np.searchsorted(self.bytes, positions)]


def _line_cuts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray):
    """Lines of each text, and a function from a number of lines of each text to the byte where they end."""
    breaks = np.flatnonzero(data == 10)
    first = np.searchsorted(breaks, starts)
    whole = np.searchsorted(breaks, ends) - first
    unfinished = (ends > starts) & (data[np.maximum(ends, 1) - 1] != 10) if len(data) else np.zeros(len(starts), bool)

    def after(count: np.ndarray) -> np.ndarray:
        inside = (count > 0) & (count <= whole)
        cut = np.where(count > whole, ends, starts)
        cut[inside] = breaks[(first + count - 1)[inside]] + 1
        return cut

    return whole + unfinished, after


def _character_cuts(index: CharacterIndex, starts: np.ndarray, ends: np.ndarray):
    """As :func:`_line_cuts`, for code points."""
    first = index.to_characters(starts)
    return index.to_characters(ends) - first, lambda count: index.to_bytes(first + count)


def _draws(seed: int, doc_id: int | None) -> list[int]:
    """Four 32-bit numbers fixed by the seed and the document's id."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i : i + 4], "big") for i in range(0, 16, 4)]


def fill_middle(
    docs: DataFrame, unit: str = "line", seed: int = 7, percent: int = 100, suffix_first: int = 50,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Move the middle of every document behind its prefix and suffix.

    Both cuts are drawn evenly from all places between units ("line" or
    "character"), fixed by ``seed`` and the document's id.  ``percent`` of the
    documents are transformed, ``suffix_first`` percent of these in the form
    "spm" (``<S>`` suffix ``<P>`` prefix ``<M>`` middle), the others as "psm"
    (``<P>`` prefix ``<S>`` suffix ``<M>`` middle).  The rest keeps its text
    in the form "plain", and so do empty texts and texts that hold a marker
    themselves, which could not be told apart again.

    Returns ``doc_id``, ``units`` (of the whole text), ``form``,
    ``prefix_chars`` and ``middle_chars`` (code points, null for "plain") and
    ``output``.  A null text counts as empty.  Repeated rows give equal rows;
    rows without an id share one draw.  Other columns are ignored.
    """
    if unit not in ("line", "character"):
        raise ValueError(f"unknown unit: {unit}")
    ship_code()
    marks = [m.encode() for m in MARKERS]

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            ids, texts = batch.column(0).to_pylist(), utf8(batch.column(1))
            joined = b"".join(texts)
            data = np.frombuffer(joined, np.uint8)
            ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
            starts = np.concatenate(([0], ends[:-1]))
            index = CharacterIndex(data)
            units, after = _line_cuts(data, starts, ends) if unit == "line" else _character_cuts(index, starts, ends)
            draws = np.array([_draws(seed, i) for i in ids], np.int64)
            cuts = np.sort(draws[:, :2] % (units + 1)[:, None], axis=1)
            low, high = after(cuts[:, 0]), after(cuts[:, 1])
            plain = (ends == starts) | (draws[:, 2] % 100 >= percent) | np.array([any(m in t for m in marks) for t in texts])
            spm = draws[:, 3] % 100 < suffix_first
            out = []
            for text, whole, first, a, b in zip(texts, plain, spm, low - starts, high - starts):
                parts = (marks[0], text[:a]), (marks[1], text[b:])
                (m1, t1), (m2, t2) = reversed(parts) if first else parts
                out.append(text if whole else b"".join((m1, t1, m2, t2, marks[2], text[a:b])))
            at = index.to_characters(low)
            yield pa.record_batch({
                "doc_id": batch.column(0), "units": units,
                "form": pa.array(np.where(plain, "plain", np.where(spm, "spm", "psm"))),
                "prefix_chars": pa.array(at - index.to_characters(starts), pa.int64(), mask=plain),
                "middle_chars": pa.array(index.to_characters(high) - at, pa.int64(), mask=plain),
                "output": pa.array(out, pa.binary()).cast(pa.string()),
            })

    source = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return source.mapInArrow(
        transform, "doc_id long, units long, form string, prefix_chars long, middle_chars long, output string"
    )


def restored_text(output: str = "output", form: str = "form") -> Column:
    """The text that :func:`fill_middle` turned into ``output``."""
    order = F.when(F.col(form) == "psm", F.array(*map(F.lit, (1, 3, 2)))).otherwise(F.array(*map(F.lit, (2, 3, 1))))
    # Inside transform, the text is split once and not for every part taken from it.
    whole = F.transform(
        F.array(F.split(F.col(output), "|".join(MARKERS), -1)), lambda parts: F.array_join(F.transform(order, lambda i: parts[i]), "")
    )
    return F.when(F.col(form) == "plain", F.col(output)).otherwise(whole[0])
