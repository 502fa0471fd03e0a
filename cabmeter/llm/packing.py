"""Packing of tokenised documents into fixed-length training sequences.

Documents are dealt at random into groups of bounded size, and each group is
packed on its own by first-fit decreasing.  A tournament tree over the free
room of all sequences finds the first one that fits in logarithmic time.
Where whole pieces cannot fill the sequences, the emptiest ones are dissolved
and their pieces cut to fill the gaps, so a group pads at most one sequence.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Split pattern of the byte-level vocabulary.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class RoomTree:
    """Free room of numbered bins, each inner node holding the larger of its children."""

    def __init__(self, bins: int, room: int):
        self.leaves = 1 << max(0, bins - 1).bit_length()
        self.most = [room] * (2 * self.leaves)

    def first(self, size: int) -> int:
        """Return the first bin with room for ``size``, which must exist."""
        node = 1
        while node < self.leaves:
            node *= 2
            if self.most[node] < size:
                node += 1
        return node - self.leaves

    def take(self, bin_: int, size: int) -> None:
        node = bin_ + self.leaves
        self.most[node] -= size
        while node > 1:
            node //= 2
            self.most[node] = max(self.most[2 * node], self.most[2 * node + 1])


def pack_lengths(lengths: list[int], room: int = 1024) -> list[tuple[int, int, int, int]]:
    """Pack items into as few bins of ``room`` as their total needs.

    Returns pieces ``(item, start, length, bin)`` in the order they lie in
    their bins.  Items of at least ``room`` give full bins first.  The rest is
    packed whole by first-fit decreasing (ties in item order); then the
    emptiest bins are dissolved and their pieces cut to fill the others.
    """
    pieces = [(i, s, room, 0) for i, n in enumerate(lengths) for s in range(0, n - room + 1, room)]
    full = len(pieces)
    pieces = [(i, s, n, b) for b, (i, s, n, _) in enumerate(pieces)]
    rests = sorted(((n % room, i) for i, n in enumerate(lengths) if n % room), key=lambda x: (-x[0], x[1]))
    if not rests:
        return pieces
    tree = RoomTree(len(rests), room)
    bins: list[list[tuple[int, int, int]]] = []
    for size, item in rests:
        at = tree.first(size)
        tree.take(at, size)
        if at == len(bins):
            bins.append([])
        bins[at].append((item, lengths[item] - size, size))
    filled = [sum(p[2] for p in b) for b in bins]
    needed = -(-sum(filled) // room)
    fullest = sorted(range(len(bins)), key=lambda b: (-filled[b], b))
    kept = fullest[:needed]
    gaps = [[room - filled[b], b] for b in reversed(kept) if filled[b] < room]  # largest first
    for loose in fullest[needed:]:
        for item, start, size in bins[loose]:
            while size:
                gap = gaps[0]
                part = min(size, gap[0])
                bins[gap[1]].append((item, start, part))
                start, size, gap[0] = start + part, size - part, gap[0] - part
                if not gap[0]:
                    gaps.pop(0)
    return pieces + [(*p, full + k) for k, b in enumerate(kept) for p in bins[b]]


def encoder(path: str) -> tiktoken.Encoding:
    """Load a byte-level vocabulary from its JSON file.

    The file spells bytes as printable characters; merges rank by their ids.
    """
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
    ranks = {bytes(byte[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


def pack_documents(
    docs: DataFrame, tokenizer: str, room: int = 1024, end_id: int = 0, group_docs: int = 4096,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Return the pieces of all documents, each with its place in a training sequence.

    A document is its token ids and ``end_id``; a null text counts as empty.
    Columns: ``doc_id``, ``start`` (ids of the document before the piece),
    ``length``, ``ids`` (little-endian unsigned 32-bit ids), ``doc_tokens``,
    ``sequence_id`` and ``offset`` (place in the sequence).  Every id lies in
    exactly one piece.  Repeated rows and rows without an id are packed as
    documents of their own.  Other columns are ignored.  ``group_docs`` is the
    mean number of documents packed together.
    """
    groups = max(1, -(-docs.count() // group_docs))
    source = docs.select(
        F.col(id_column).cast("long").alias("doc_id"), F.coalesce(text_column, F.lit("")).alias("text"),
        F.spark_partition_id().alias("part"),
    )

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        draw = None
        for batch in batches:
            if not batch.num_rows:
                continue
            draw = draw or np.random.default_rng(batch.column(2)[0].as_py())
            wide = encode.n_vocab > 65_536 or end_id >= 65_536
            ids = [
                np.append(encode.encode_to_numpy(t, allowed_special="all"), np.uint32(end_id)).astype("<u4" if wide else "<u2").tobytes()
                for t in batch.column(1).to_pylist()
            ]
            group = pa.array(draw.integers(0, groups, batch.num_rows).astype(np.int32))
            yield pa.record_batch([batch.column(0), group, pa.array([4 if wide else 2] * len(ids), pa.int32()), pa.array(ids, pa.binary())], ["doc_id", "group", "width", "ids"])

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("ids", "ascending")])
        width = table["width"][0].as_py()
        doc_ids, ids = table["doc_id"].to_pylist(), table["ids"].to_pylist()
        lengths = [len(x) // width for x in ids]
        pieces = pack_lengths(lengths, room)
        item, start, length, bin_ = np.array(pieces, np.int64).T
        new = np.concatenate(([True], bin_[1:] != bin_[:-1]))
        before = np.cumsum(length) - length
        offset = before - before[new][np.cumsum(new) - 1]
        parts = [np.frombuffer(ids[i], f"<u{width}", n, s * width).astype("<u4").tobytes() for i, s, n, _ in pieces]
        return pa.table({
            "doc_id": pa.array([doc_ids[i] for i in item], pa.int64()), "start": start, "length": length,
            "ids": pa.array(parts, pa.binary()), "doc_tokens": np.array(lengths, np.int64)[item],
            "sequence_id": (table["group"][0].as_py() << 32) + bin_, "offset": offset,
        })

    return (
        source.mapInArrow(tokenise, "doc_id long, group int, width int, ids binary")
        .groupBy("group")
        .applyInArrow(pack, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
    )
