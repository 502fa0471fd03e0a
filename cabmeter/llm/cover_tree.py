"""Exact embedding near-duplicates by dual traversal of cover trees.

On unit vectors a cosine threshold is a distance threshold.  Vectors are
dealt to cells around pivots, and cells into shards of bounded size.  Two
shards are compared unless their cells' covering radii keep all their vectors
apart.  A comparison walks a cover tree of each side, whose nested levels have
halving radii: node pairs that are too far apart are dropped whole, node pairs
that are close throughout are linked whole, and only the rest is compared
vector by vector.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmeter.llm.common import star_roots, vectors, written
from cabmeter.llm.components import component_roots

#: Vectors in one shard, on average, and pivots at most.
SHARD_ROWS, PIVOTS = 8_192, 256
#: Radii of the tree's levels.
RADII = (1.0, 0.5, 0.25)
#: Slack for rounding when whole nodes are dropped or linked.
SLACK = 1e-6
#: Slack for squared distances in single precision, where pairs are only ruled out.
ROUGH = 1e-4
#: Links held before they are merged into sets.
LINKS = 2_000_000


class CoverTree:
    """Nested levels of centres over the rows of a matrix of unit vectors.

    The rows below a centre of level ``k`` lie within ``RADII[k]`` of it; every
    centre stays one on the levels below.  ``centres[k]`` are rows,
    ``parent[k]`` the centres above them, and ``reach[k]`` their distances to
    the farthest row below them.
    """

    def __init__(self, points: np.ndarray):
        self.points = points
        self._rough = points.astype(np.float32)
        centres, node = self._cover(1 - RADII[0] ** 2 / 2)
        self.centres, self.parent, under = [centres], [np.zeros(len(centres), np.int64)], [node]
        for radius in RADII[1:]:
            centres, parent, node = self._split(centres, node, 1 - radius**2 / 2)
            self.centres.append(centres)
            self.parent.append(parent)
            under.append(node)
        self.reach = []
        for centres, node in zip(self.centres, under):
            reach = np.zeros(len(centres))
            np.maximum.at(reach, node, np.linalg.norm(points - points[centres[node]], axis=1))
            self.reach.append(reach)
        self.members = np.argsort(node, kind="stable")
        self.bounds = np.searchsorted(node[self.members], np.arange(len(centres) + 1))

    def _cover(self, least: float) -> tuple[np.ndarray, np.ndarray]:
        """Pick centres until each row has one with at least this cosine; return them and each row's centre."""
        node = np.zeros(len(self.points), np.int64)
        centres: list[int] = []
        for start in range(0, len(node), 512):
            block = self._rough[start : start + 512]
            best = np.full(len(block), -2.0)
            if centres:
                cosine = block @ self._rough[centres].T
                nearest = cosine.argmax(axis=1)
                node[start : start + 512] = nearest
                best = cosine[np.arange(len(block)), nearest]
            loose = np.flatnonzero(best < least)
            near = block[loose] @ block[loose].T >= least
            open_ = np.ones(len(loose), bool)
            for i in range(len(loose)):
                if open_[i]:
                    node[start + loose[near[i] & open_]] = len(centres)
                    open_ &= ~near[i]
                    centres.append(start + loose[i])
        return np.array(centres, np.int64), node

    def _split(self, centres: np.ndarray, node: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split each node into nodes of a smaller radius, the first around its old centre."""
        new, parent = centres.tolist(), list(range(len(centres)))
        below = node.copy()
        order = np.argsort(node, kind="stable")
        bounds = np.searchsorted(node[order], np.arange(len(centres) + 1))
        for i in np.flatnonzero(np.diff(bounds) > 1).tolist():
            rows = order[bounds[i] : bounds[i + 1]]
            rows = rows[self._rough[rows] @ self._rough[centres[i]] < least]
            while len(rows):
                near = self._rough[rows] @ self._rough[rows[0]] >= least
                near[0] = True
                below[rows[near]] = len(new)
                new.append(int(rows[0]))
                parent.append(i)
                rows = rows[~near]
        return np.array(new, np.int64), np.array(parent, np.int64), below

    def children(self, level: int, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return positions in ``nodes`` and the nodes of the next level below them."""
        order = np.argsort(self.parent[level + 1], kind="stable")
        bounds = np.searchsorted(self.parent[level + 1][order], np.arange(len(self.centres[level]) + 1))
        sizes = np.diff(bounds)[nodes]
        at = np.repeat(np.arange(len(nodes)), sizes)
        step = np.arange(len(at)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        return at, order[bounds[nodes][at] + step]


def close_tops(a: CoverTree, b: CoverTree, limit: float) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs of top nodes that may hold rows within ``limit`` of each other.

    A pair may if the distance of its centres is at most ``limit`` plus both
    reaches.  Squared and written out, this is one product of vectors with
    three more components.
    """
    far = limit + a.reach[0]
    left = np.column_stack([a.points[a.centres[0]], far, far**2 / 2, np.ones(len(far))]).astype(np.float32)
    reach = b.reach[0]
    right = np.column_stack([b.points[b.centres[0]], reach, np.ones(len(reach)), reach**2 / 2]).astype(np.float32).T.copy()
    pairs = [np.nonzero(left[start : start + 512] @ right >= 1 - ROUGH) for start in range(0, len(left), 512)]
    return np.concatenate([x + 512 * i for i, (x, _) in enumerate(pairs)]), np.concatenate([y for _, y in pairs])


def linked_rows(a: CoverTree, b: CoverTree, cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Walk two trees together and link all rows with at least this cosine.

    Returns the number of links of each row of ``a`` and of ``b``, and the
    linked sets over the rows of ``a`` followed by those of ``b``.  With
    ``a is b`` a row counts as linked to itself.
    """
    limit = math.sqrt(2 - 2 * cosine)
    offset = 0 if a is b else len(a.points)
    links_a, links_b = np.zeros(len(a.points), np.int64), np.zeros(len(b.points), np.int64)
    x, y = close_tops(a, b, limit)
    for level in range(1, len(RADII)):
        at, x = a.children(level - 1, x)
        at, y = b.children(level - 1, y[at])
        x = x[at]
        kept = [np.empty(0, bool)]
        for start in range(0, len(x), 100_000):
            i, j = x[start : start + 100_000], y[start : start + 100_000]
            near = np.einsum("ij,ij->i", a._rough[a.centres[level][i]], b._rough[b.centres[level][j]])
            kept.append(2 - 2 * near <= (limit + a.reach[level][i] + b.reach[level][j]) ** 2 + ROUGH)
        kept = np.concatenate(kept)
        x, y = x[kept], y[kept]
    low, high = a.centres[-1][x], b.centres[-1][y]
    near = np.einsum("ij,ij->i", a.points[low], b.points[high])
    whole = np.sqrt(np.maximum(0, 2 - 2 * near)) + a.reach[-1][x] + b.reach[-1][y] <= limit - SLACK
    single = (np.diff(a.bounds)[x] == 1) & (np.diff(b.bounds)[y] == 1)
    pair = single & (near >= cosine)
    np.add.at(links_a, low[pair], 1)
    np.add.at(links_b, high[pair], 1)
    root = star_roots(np.arange(offset + len(b.points)), low[pair], high[pair] + offset)
    found, held = [(low[:0], high[:0])], 0
    for i, j, close in zip(x[~single].tolist(), y[~single].tolist(), whole[~single].tolist()):
        left, right = a.members[a.bounds[i] : a.bounds[i + 1]], b.members[b.bounds[j] : b.bounds[j + 1]]
        if close:
            links_a[left] += len(right)
            links_b[right] += len(left)
            found.append((np.append(left, np.full(len(right), left[0])), np.append(np.full(len(left), right[0]), right)))
            continue
        for start in range(0, len(left), 1024):
            rows = left[start : start + 1024]
            near = a.points[rows] @ b.points[right].T >= cosine
            links_a[rows] += near.sum(axis=1)
            links_b[right] += near.sum(axis=0)
            p, q = np.nonzero(near)
            found.append((rows[p], right[q]))
            held += len(p)
            if held > LINKS:
                root, found, held = star_roots(root, *_joined(found, offset)), found[:1], 0
    return links_a, links_b, star_roots(root, *_joined(found, offset))


def _joined(found: list[tuple[np.ndarray, np.ndarray]], offset: int) -> tuple[np.ndarray, np.ndarray]:
    left, right = (np.concatenate(f) for f in zip(*found))
    return left, right + offset


def near_duplicate_vectors(embeddings: DataFrame, cosine: float = 0.95) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row.

    Rows with at least this cosine (in double precision) are linked;
    ``component_id`` is the smallest id reachable by links, and ``kept`` says
    whether it is the row's own.  Vectors that are null, empty, zero or hold a
    null or non-finite component link with nothing, nor do rows without an id.
    Rows that repeat an id count as one vector, the smallest of theirs, and
    each gets its result.  Vectors shorter than the longest end in zeros.
    Other columns are ignored.
    """
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    usable = F.col("vec_id").isNotNull() & F.exists("embedding", lambda x: x != 0) & F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )
    points = written(rows.where(usable).groupBy("vec_id").agg(F.min("embedding").alias("embedding")), "vectors")
    count, width = points.agg(F.count("*"), F.max(F.size("embedding"))).first()
    if not count:
        found = points.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    else:
        found = _linked(points, count, width, cosine)
    return rows.select("vec_id").join(found, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.coalesce("component_id", "vec_id") == F.col("vec_id"), F.lit(True)).alias("kept"),
    )


def _unit(matrix: np.ndarray) -> np.ndarray:
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)  # so that squares neither vanish nor overflow
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _linked(points: DataFrame, count: int, width: int, cosine: float) -> DataFrame:
    wanted = min(PIVOTS, -(-count // SHARD_ROWS))
    sample = points.orderBy(F.xxhash64("vec_id"), "vec_id").limit(wanted).toArrow()
    pivots = _unit(vectors(sample["embedding"], width))

    def place(batches):
        for batch in batches:
            unit = _unit(vectors(batch.column(1), width))
            near = unit @ pivots.T
            cell = near.argmax(axis=1).astype(np.int32) if len(unit) else np.empty(0, np.int32)
            apart = np.linalg.norm(unit - pivots[cell], axis=1)
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(cell), pa.array(apart)], ["vec_id", "embedding", "cell", "apart"])

    placed = written(points.mapInArrow(place, "vec_id long, embedding array<double>, cell int, apart double"), "placed-vectors")
    cells = {r.cell: (r.n, r.reach) for r in placed.groupBy("cell").agg(F.count("*").alias("n"), F.max("apart").alias("reach")).collect()}
    limit = math.sqrt(2 - 2 * cosine) + SLACK
    parts = {c: -(-n // SHARD_ROWS) for c, (n, _) in cells.items()}
    near = [
        (a, b, parts[a], parts[b]) for a in cells for b in cells
        if np.linalg.norm(pivots[a] - pivots[b]) <= cells[a][1] + cells[b][1] + limit
    ]
    partners = points.sparkSession.createDataFrame(near, "cell int, other int, own_parts int, parts int")
    sharded = placed.join(F.broadcast(partners), "cell").withColumn("part", F.pmod(F.xxhash64("vec_id"), "own_parts").cast("int"))
    own, other = F.struct("cell", "part"), F.struct(F.col("other").alias("cell"), F.col("other_part").alias("part"))
    units = sharded.withColumn("other_part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        "vec_id", "embedding", F.least(own, other).alias("low"), F.greatest(own, other).alias("high"), (own <= other).alias("is_low")
    )

    def compare(table: pa.Table) -> pa.Table:
        ids = table["vec_id"].to_numpy()
        unit = _unit(vectors(table["embedding"], width))
        low = table["is_low"].to_numpy()
        same = table["low"][0].as_py() == table["high"][0].as_py()
        if same:
            tree = CoverTree(unit)
            links, _, root = linked_rows(tree, tree, cosine)
            links = links - 1
        elif low.all() or not low.any():
            links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
        else:
            order = np.concatenate([np.flatnonzero(low), np.flatnonzero(~low)])
            ids, size = ids[order], int(low.sum())
            first, second, root = linked_rows(CoverTree(unit[order[:size]]), CoverTree(unit[order[size:]]), cosine)
            links = np.concatenate([first, second])
        linked = links > 0
        return pa.table({"vec_id": ids[linked], "links": links[linked], "root": ids[root[linked]]})

    found = written(
        units.groupBy("low", "high").applyInArrow(compare, "vec_id long, links long, root long"), "vector-links"
    )
    roots = component_roots(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    return found.groupBy("vec_id").agg(F.sum("links").alias("n_links")).join(
        roots.toDF("vec_id", "component_id"), "vec_id", "left"
    ).select("vec_id", "n_links", F.coalesce("component_id", "vec_id").alias("component_id"))
