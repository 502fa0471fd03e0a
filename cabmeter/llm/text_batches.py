"""Reading texts as UTF-8 bytes inside tasks, a bounded part of an Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Keeps letters, digits and all bytes of non-ASCII characters; letters become lower case, the rest white space.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def words_of(text: bytes) -> list[bytes]:
    """Words of a UTF-8 text: runs of letters, digits and non-ASCII characters, with A-Z in lower case."""
    return text.translate(WORD_BYTES).split()


def small_batches(batches: Iterator[pa.RecordBatch], text: str = "text", size: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts (or lists) of each part hold at most ``size`` bytes (or items); a longer one has a part of its own."""
    for batch in batches:
        if not batch.num_rows:
            continue
        column = batch.column(text)
        measure = pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
        lengths = pc.fill_null(measure(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        before = np.cumsum(lengths) - lengths
        first = 0
        while first < batch.num_rows:
            end = max(first + 1, int(np.searchsorted(before + lengths, before[first] + size, "right")))
            yield batch.slice(first, end - first)
            first = end


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of a column as bytes; a null text is empty."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]
