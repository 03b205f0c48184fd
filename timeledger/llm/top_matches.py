"""Exact search for the vectors with the highest inner products, on a bit-sliced index.

Vectors are held as integers. Every part of the index covers a bounded number
of them, and keeps the leading bits of each component as slices: bitmaps with
one bit per vector. For a query, the slices are added up with bitmap
arithmetic, each as often as the query's component says, which gives the
slices of all scores at once, up to a known error. From the most significant
slice downwards these tell the k-th best score; only vectors that the error
leaves in reach of it are scored exactly. Nothing is estimated: every vector
outside that reach is certain to have k better ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timeledger.llm.columns import stored

#: Vectors of one part of the index, and queries that meet a part together, on average.
PART_ROWS = 8192
TILE_ROWS = 4096

#: Leading bits kept of each component, and of each of a query's weights. They decide the speed, not the result.
COMPONENT_BITS = 6
WEIGHT_BITS = 6

INDEX = "part int, ids binary, width int, components binary, shifts array<int>, slices binary"
TILE = "tile int, ids binary, width int, components binary"


def scaled(vector: Column, scale: float) -> Column:
    """Each component times ``scale``, rounded down; null for vectors that are null or hold null, NaN or infinite components."""
    usable = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.when(usable, F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double"))))


def _packed(rows: pa.Table, width: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ids in ascending order, and their components; short vectors end in zeros. Of rows with one id, the smallest vector counts."""
    found: dict[int, list[int]] = {}
    for key, vector in zip(rows.column("id").to_pylist(), rows.column("vector").to_pylist(), strict=True):
        found[key] = min(found.get(key, vector), vector)
    ids = sorted(found)
    values = np.zeros((len(ids), width or max(1, *(len(found[i]) for i in ids), 1)), np.int64)
    for row, key in zip(values, ids, strict=True):
        row[: len(found[key])] = found[key]
    return np.array(ids, np.int64), values


def _smallest_type(values: np.ndarray) -> np.ndarray:
    """``values`` in the narrowest integers that hold them all, to move fewer bytes."""
    reach = max(int(values.max(initial=0)), -int(values.min(initial=0)) - 1)
    return values.astype(np.int16 if reach < 1 << 15 else np.int32 if reach < 1 << 31 else np.int64)


def _components(table: pa.Table) -> np.ndarray:
    """The integers that ``_smallest_type`` made, as 64-bit ones."""
    data, n, width = table.column("components")[0].as_py(), len(table.column("ids")[0].as_py()) // 8, table.column("width")[0].as_py()
    return np.frombuffer(data, f"<i{len(data) // (n * width)}").reshape(n, width).astype(np.int64)


def bit_slices(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each component, how many low bits are left out, and a bitmap over all vectors for each bit kept, lowest first."""
    above = values - values.min(axis=0)
    shifts = np.array([max(0, int(top).bit_length() - COMPONENT_BITS) for top in above.max(axis=0)])
    kept = (above >> shifts).T.astype(np.uint8)
    padded = np.zeros((kept.shape[0], COMPONENT_BITS, -(-kept.shape[1] // 64) * 64), np.uint8)
    padded[:, :, : kept.shape[1]] = (kept[:, None, :] >> np.arange(COMPONENT_BITS)[:, None]) & 1
    return shifts, np.packbits(padded, axis=2, bitorder="little").view(np.uint64)


def build_index(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", scale: float = 1024) -> DataFrame:
    """The stored index of ``vectors``, one row per part.

    Rows without an id, and vectors that are null or hold null or non-finite
    components, take no part. Scaled components must be so small that inner
    products fit into 64 bits.
    """
    rows = vectors.select(F.col(key).cast("long").alias("id"), scaled(F.col(vector), scale).alias("vector")).dropna()

    def build(part: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        ids, values = _packed(table)
        shifts, slices = bit_slices(values)
        return pa.table({
            "part": pa.array([part[0].as_py()], pa.int32()), "ids": [ids.tobytes()], "width": pa.array([values.shape[1]], pa.int32()),
            "components": [_smallest_type(values).tobytes()], "shifts": pa.array([shifts.tolist()], pa.list_(pa.int32())), "slices": [slices.tobytes()],
        })

    return stored(_dealt(rows, "part", PART_ROWS).groupBy("part").applyInArrow(build, INDEX), "vector-index")


def _dealt(rows: DataFrame, name: str, size: int) -> DataFrame:
    """``rows`` with a number by the hash of their id, so that about ``size`` of them share one."""
    return rows.withColumn(name, F.pmod(F.xxhash64("id"), F.lit(max(1, -(-rows.count() // size)))).cast("int"))


def top_matches(index: DataFrame, queries: DataFrame, k: int, key: str = "vec_id", vector: str = "embedding", scale: float = 1024) -> DataFrame:
    """The ``k`` vectors of the index with the highest inner products with each query, or all if there are fewer.

    Returns ``query_id``, ``rank`` from 1, the match's ``vec_id`` and ``score``. Ties
    go to the smaller id; a vector with the query's own id is no match of it.
    Queries are dealt out in tiles, and each part meets each tile in a task of
    its own, so neither side has to fit into one task.
    """
    rows = queries.select(F.col(key).cast("long").alias("id"), scaled(F.col(vector), scale).alias("vector")).dropna()

    def pack(tile: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        ids, values = _packed(table)
        return pa.table({
            "tile": pa.array([tile[0].as_py()], pa.int32()), "ids": [ids.tobytes()], "width": pa.array([values.shape[1]], pa.int32()),
            "components": [_smallest_type(values).tobytes()],
        })

    tiles = stored(_dealt(rows, "tile", TILE_ROWS).groupBy("tile").applyInArrow(pack, TILE), "query-tiles")
    n_parts, n_tiles = (df.agg(F.max(name)).first()[0] for df, name in ((index, "part"), (tiles, "tile")))
    every_tile = F.explode(F.sequence(F.lit(0), F.lit(n_tiles or 0))).alias("tile")
    every_part = F.explode(F.sequence(F.lit(0), F.lit(n_parts or 0))).alias("part")

    def search(part: pa.Table, tile: pa.Table) -> pa.Table:
        found = _best_of_part(part, tile, k) if part.num_rows and tile.num_rows else []
        columns = [np.concatenate([np.empty(0, np.int64), *column]) for column in zip(*found, strict=True)] or [np.empty(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    pairs = index.select("*", every_tile).groupBy("part", "tile").cogroup(tiles.select("*", every_part).groupBy("part", "tile"))
    found = pairs.applyInArrow(search, "query_id long, vec_id long, score long")
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _best_of_part(part: pa.Table, tile: pa.Table, k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each query of a tile: its id, and the ids and scores of its best vectors in a part."""
    ids, values = np.frombuffer(part.column("ids")[0].as_py(), np.int64), _components(part)
    shifts = np.array(part.column("shifts")[0].as_py(), np.int64)
    slices = np.frombuffer(part.column("slices")[0].as_py(), np.uint64).reshape(len(shifts), COMPONENT_BITS, -1)
    everyone = np.packbits(np.arange(slices.shape[2] * 64) < len(ids), bitorder="little").view(np.uint64)
    queries = np.zeros((len(tile.column("ids")[0].as_py()) // 8, len(shifts)), np.int64)
    given = _components(tile)[:, : len(shifts)]
    queries[:, : given.shape[1]] = given
    for query_id, query in zip(np.frombuffer(tile.column("ids")[0].as_py(), np.int64), queries, strict=True):
        others = everyone.copy()
        own = int(np.searchsorted(ids, query_id))
        if own < len(ids) and ids[own] == query_id:
            others[own // 64] &= ~(np.uint64(1) << np.uint64(own % 64))
        near = within_reach(slices, shifts, query, others, k)
        scores = values[near] @ query
        best = np.lexsort((ids[near], -scores))[:k]
        yield np.full(len(best), query_id), ids[near][best], scores[best]


def within_reach(slices: np.ndarray, shifts: np.ndarray, query: np.ndarray, rows: np.ndarray, k: int) -> np.ndarray:
    """Numbers of those among ``rows``, a bitmap, that may have one of the ``k`` highest inner products with ``query``."""
    weights = query << shifts
    cut = max(0, int(np.abs(weights).max()).bit_length() - WEIGHT_BITS)
    rounded = weights >> cut
    # What the left-out bits of weights and components can add up to, from the lowest to the highest case.
    error = int(((weights - (rounded << cut)) * ((1 << COMPONENT_BITS) - 1)).sum() + (np.abs(query) * ((1 << shifts) - 1)).sum())
    # A negative weight counts the bits that are not set; that moves all sums by the same amount.
    counted = np.where((rounded < 0)[:, None, None], ~slices, slices).reshape(-1, slices.shape[2])
    sums = added(counted, (np.abs(rounded)[:, None] << np.arange(COMPONENT_BITS)).reshape(-1))
    limit = kth_highest(sums, rows, k) - -(-error >> cut) - 1
    chosen = at_least(sums, rows, max(0, limit))
    return np.flatnonzero(np.unpackbits(chosen.view(np.uint8), bitorder="little"))


def added(bitmaps: np.ndarray, weights: np.ndarray) -> list[np.ndarray]:
    """The slices, lowest first, of each column's sum of ``weights`` over the bitmaps in which its bit is set."""
    sums, carried = [], bitmaps[:0]
    for bit in range(int(weights.max(initial=0)).bit_length() + len(weights).bit_length()):
        layer, carries = np.concatenate([bitmaps[(weights >> bit) & 1 == 1], carried]), [bitmaps[:0]]
        while len(layer) > 1:
            third = max(1, len(layer) // 3)
            a, b = layer[:third], layer[third : 2 * third]
            c = layer[2 * third : 3 * third] if len(layer) > 2 else np.zeros_like(a)
            either = a ^ b
            carries.append((a & b) | (either & c))
            layer = np.concatenate([either ^ c, layer[3 * third :]])
        sums.append(layer[0] if len(layer) else np.zeros_like(bitmaps[0]))
        carried = np.concatenate(carries)
    return sums


def kth_highest(sums: list[np.ndarray], rows: np.ndarray, k: int) -> int:
    """The k-th highest sum among ``rows``, read from the most significant slice downwards; 0 if there are fewer rows."""
    above, level, value = np.zeros_like(rows), rows, 0
    for bit in range(len(sums) - 1, -1, -1):
        having = level & sums[bit]
        if int(np.bitwise_count(above | having).sum()) >= k:
            level, value = having, value | 1 << bit
        else:
            above, level = above | having, level & ~sums[bit]
    return value


def at_least(sums: list[np.ndarray], rows: np.ndarray, limit: int) -> np.ndarray:
    """The bitmap of those among ``rows`` whose sum is ``limit`` or more."""
    above, level = np.zeros_like(rows), rows
    for bit in range(len(sums) - 1, -1, -1):
        if limit >> bit & 1:
            level = level & sums[bit]
        else:
            above, level = above | (level & sums[bit]), level & ~sums[bit]
    return above | level
