"""Near-duplicate documents by SimHash fingerprints and sharded BK-trees.

The 64 bits are cut into blocks, and a band is all blocks but ``max_bits``, so
fingerprints within ``max_bits`` differing bits agree on at least one band.  More
fingerprints get more and longer bands.  Each band value is a shard with a
BK-tree of its own, whose children are keyed by their Hamming distance to the
parent.  Every fingerprint searches the trees of its shards and follows only
edges whose key lies within the radius of its own distance to the parent.
A crowded shard is dealt into sub-shards, and every pair of sub-shards is one
unit of work that gets the tree of one and the fingerprints of the other, so
no shard is ever held whole by one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmeter.llm.common import star_roots, written
from cabmeter.llm.components import component_roots, with_lowest

#: Fingerprints in one tree, at most.
TREE_SIZE = 2048
#: Fingerprints that a band value is expected to hold, at most.
SHARD_SIZE = 256
#: Tree nodes visited at once, at most.
VISITS = 2_000_000


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Return the SimHash of ``text`` (UTF-8) over lower-cased word shingles, repeats included."""
    words = text.lower().split()  # of bytes: A-Z only, and ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1])).tolist()
    ends = (ends - 1).tolist()[min(shingle_words, len(words)) - 1 :]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in zip(starts, ends)), "<u8", len(ends))
    ones = np.zeros(64, np.int64)
    for block in np.split(hashes, range(65_536, len(hashes), 65_536)):
        bits = np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 3, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (hex) and ``component_id`` for every row of ``docs``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are
    linked; ``component_id`` is the smallest id reachable by links.  Null and
    empty texts have fingerprint zero and are linked like any other.  Repeated
    rows are returned as often as they occur.  Rows without an id are returned
    too, and name a component only if it holds no id at all (null then).
    Other columns are ignored.
    """

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [fingerprint(t or b"", shingle_words) for t in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(np.array(bits, np.uint64).view(np.int64))], ["doc_id", "bits"])

    source = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("binary").alias("text"))
    members = written(source.mapInArrow(prints, "doc_id long, bits long"), "fingerprints")
    classes = written(members.groupBy("bits").agg(F.min("doc_id").alias("low")), "fingerprint-classes")
    roots = component_roots(fingerprint_links(classes.select("bits"), max_bits))
    rooted = classes.join(roots, classes.bits == roots.node, "left").select("bits", "low", F.coalesce("root", "bits").alias("root"))
    rooted = with_lowest(rooted, rooted, "root", "low", "bits", classes.count())
    named = written(rooted.select("bits", F.col("lowest").alias("component_id")), "fingerprint-components")
    return members.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def band_masks(max_bits: int, fingerprints: int) -> list[int]:
    """Return masks (signed) such that fingerprints within ``max_bits`` bits agree under at least one.

    Each mask keeps all but ``max_bits`` blocks.  With more blocks a mask keeps
    more bits, so blocks are added until random fingerprints would fill a band
    value with at most ``SHARD_SIZE``; the work for each then stays about level.
    """
    blocks = max_bits + 1
    while blocks < 64 and fingerprints >> (64 * (blocks - max_bits) // blocks) > SHARD_SIZE:
        blocks += 1
    edges = [64 * i // blocks for i in range(blocks + 1)]
    kept = combinations([(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])], blocks - max_bits)
    return [mask - (1 << 64) if mask >> 63 else mask for mask in map(sum, kept)]


def fingerprint_links(classes: DataFrame, max_bits: int) -> DataFrame:
    """Return links ``a``, ``b`` that connect all distinct ``bits`` within ``max_bits`` of each other.

    Links found in one unit of work are reduced to a forest that connects the
    same fingerprints, so a dense group gives as many rows as it has members.
    """
    keys = F.array(*[
        F.struct(F.lit(i).alias("band"), F.col("bits").bitwiseAND(mask).alias("value"))
        for i, mask in enumerate(band_masks(max_bits, classes.count()))
    ])
    keyed = classes.select("bits", F.explode(keys).alias("key")).select("bits", "key.*")
    crowded = written(
        keyed.groupBy("band", "value").count().where(F.col("count") > TREE_SIZE)
        .select("band", "value", F.ceil(F.col("count") / TREE_SIZE).cast("int").alias("parts")),
        "crowded-shards",
    )
    parted = keyed.join(crowded, ["band", "value"], "left").select(
        "bits", "band", "value", F.coalesce("parts", F.lit(1)).alias("parts")
    ).withColumn("own", F.pmod(F.xxhash64("bits"), F.col("parts")).cast("int"))
    units = parted.select(
        "bits", "band", "value", "own", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    ).select("band", "value", F.least("own", "other").alias("tree"), F.greatest("own", "other").alias("seekers"), "own", "bits")
    order = ["band", "value", "tree", "seekers"]

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_units(batches, 4):
            band, value, tree, seekers, own, bits = rows
            new = np.ones(len(bits), bool)
            new[1:] = np.any([x[1:] != x[:-1] for x in (band, value, tree, seekers)], axis=0)
            root = linked_roots(np.cumsum(new) - 1, bits.view(np.uint64), own == tree, own == seekers, max_bits)
            moved = root != np.arange(len(root))
            yield pa.record_batch([pa.array(bits[moved]), pa.array(bits[root[moved]])], ["a", "b"])

    return units.repartition(*order).sortWithinPartitions(*order).mapInArrow(links, "a long, b long")


def whole_units(batches: Iterator[pa.RecordBatch], key_columns: int, rows: int = 200_000) -> Iterator[list[np.ndarray]]:
    """Regroup sorted batches so that rows with one key stay together; yields columns of about ``rows`` rows."""
    held: list[list[np.ndarray]] = []
    for batch in batches:
        held.append([c.to_numpy(zero_copy_only=False) for c in batch.columns])
        if sum(len(x[0]) for x in held) < rows:
            continue
        columns = [np.concatenate(x) for x in zip(*held)]
        last = np.all([c == c[-1] for c in columns[:key_columns]], axis=0)
        first = int(np.argmax(last))
        if first:
            yield [c[:first] for c in columns]
        held = [[c[first:] for c in columns]]
    if held and sum(len(x[0]) for x in held):
        yield [np.concatenate(x) for x in zip(*held)]


def linked_roots(unit: np.ndarray, bits: np.ndarray, planted: np.ndarray, seeking: np.ndarray, radius: int) -> np.ndarray:
    """Grow one BK-tree for each unit from its ``planted`` rows and search it with its ``seeking`` rows.

    All trees of the call grow and are searched level by level together.
    Returns, for each row, the lowest row of the linked set it belongs to.
    """
    slots, nodes = _grow(unit, bits, planted)
    trees = int(unit[-1]) + 1
    root = np.arange(len(bits))
    sizes = np.bincount(unit[planted], minlength=trees)
    queries = np.flatnonzero(seeking) if len(slots) else np.empty(0, np.int64)
    share = np.cumsum(sizes[unit[queries]]) // VISITS
    for part in np.split(queries, np.flatnonzero(np.diff(share)) + 1):
        query, slot = part, unit[part]
        while query.size:
            at = np.minimum(np.searchsorted(slots, slot), len(slots) - 1)
            there = slots[at] == slot
            query, node = query[there], nodes[at[there]]
            apart = np.bitwise_count(bits[query] ^ bits[node]).astype(np.int64)
            near = apart <= radius
            root = star_roots(root, query[near], node[near])
            steps = [apart + e for e in range(-radius, radius + 1)]
            inside = [(s >= 0) & (s <= 64) for s in steps]
            slot = np.concatenate([trees + 65 * node[i] + s[i] for s, i in zip(steps, inside)])
            query = np.concatenate([query[i] for i in inside])
            known = np.searchsorted(slots, slot)
            known[known == len(slots)] = 0
            found = slots[known] == slot
            query, slot = query[found], slot[found]
    return root


def _grow(unit: np.ndarray, bits: np.ndarray, planted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted places of all trees and the row that holds each.

    A place is a tree's root, or a distance below a parent.  Of the rows that
    want a place the first takes it; the others go on to its children.
    """
    trees = int(unit[-1]) + 1
    row = np.flatnonzero(planted)
    slot = unit[row]
    places, holders = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    while row.size:
        order = np.argsort(slot, kind="stable")
        row, slot = row[order], slot[order]
        first = np.concatenate(([True], slot[1:] != slot[:-1]))
        places.append(slot[first])
        holders.append(row[first])
        parent = row[first][np.cumsum(first) - 1][~first]
        row = row[~first]
        slot = trees + 65 * parent + np.bitwise_count(bits[row] ^ bits[parent]).astype(np.int64)
    place, holder = np.concatenate(places), np.concatenate(holders)
    order = np.argsort(place)
    return place[order], holder[order]
