"""Exact nearest neighbours on a plane.

Points are first gathered into places, so any number of points at one spot costs no more than a few. An adaptive grid
then cuts the plane into strips and the strips into cells that hold about equally many places: crowded
areas get small cells. Each place looks for neighbours in its own cell first. The farthest one found tells how far
it must look, and it visits just those other cells that come nearer than that.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxroll.operators.inference import edges_below
from taxroll.session import materialize

PLACES_PER_CELL = 500
# A search task takes seconds however many places there are: more places make more tasks, not longer ones.
PLACES_PER_TASK = 25_000
# Every task gets the bounds of all cells, five numbers each. Beyond this many, cells grow instead.
MOST_CELLS = 1 << 16
# Candidates for the cuts between strips, several for each of the most strips there can be.
CUTS = 1024
BLOCK = 64  # positions compared at once: few enough for their distances to stay in the cache


class Places:
    """Places as arrays, with the candidates of all of them one after another."""

    def __init__(self, table: pa.Table):
        self.x, self.y = (table.column(c).to_numpy() for c in ("x", "y"))
        points = table.column("points").combine_chunks()
        self.ends = points.offsets.to_numpy().astype(np.int64)
        self.keys, self.values = (points.flatten().field(i) for i in (0, 1))
        self.order = self.keys.to_numpy()
        self.counts = np.diff(self.ends)

    def __len__(self) -> int:
        return len(self.x)


def nearest_points(x: np.ndarray, y: np.ndarray, places: Places, k: int, weights: tuple[float, float]) -> tuple[np.ndarray, ...]:
    """For each position the nearest ``k`` points, ties to the smaller key: position number, distance and point number."""
    found = []
    for first in range(0, len(x), BLOCK):
        a, b = (own[first : first + BLOCK, None] - other[None, :] for own, other in ((x, places.x), (y, places.y)))
        distance = weights[0] * (a * a) + weights[1] * (b * b)
        # The k nearest places, and those as near as the last of them, hold the k nearest points.
        last = np.partition(distance, k - 1, axis=1)[:, k - 1 : k] if k < len(places) else np.inf
        row, place = np.nonzero(distance <= last)
        n = places.counts[place]
        points = np.repeat(places.ends[place + 1] - np.cumsum(n), n) + np.arange(n.sum())
        rows, distances = np.repeat(row, n), np.repeat(distance[row, place], n)
        order = np.lexsort((places.order[points], distances, rows))
        rows, distances, points = rows[order], distances[order], points[order]
        starts = np.searchsorted(rows, np.arange(rows[-1] + 1))
        kept = np.arange(len(rows)) - starts[rows] < k
        found.append((rows[kept] + first, distances[kept], points[kept]))
    return tuple(np.concatenate(c) for c in zip(*found, strict=True))


def box_distances(at: np.ndarray, low: np.ndarray, high: np.ndarray, weights: tuple[float, float]) -> np.ndarray:
    """How near each box comes to each position: one row per position."""
    x, y = (np.maximum(np.maximum(low[:, i] - at[:, i, None], at[:, i, None] - high[:, i]), 0) for i in (0, 1))
    return weights[0] * (x * x) + weights[1] * (y * y)


class Grid:
    """The bounds of all cells that hold places, strip by strip, and how many points each offers."""

    def __init__(self, cells: list):
        cells = sorted(cells, key=lambda c: (c["strip"], c["cell"]))
        self.number = np.array([c["cell"] for c in cells], np.int32)
        self.low = np.array([(c["x0"], c["y0"]) for c in cells]).reshape(-1, 2)
        self.high = np.array([(c["x1"], c["y1"]) for c in cells]).reshape(-1, 2)
        self.points = np.array([c["points"] for c in cells], np.int64)
        starts = np.unique([c["strip"] for c in cells], return_index=True)[1]
        self.strips = [slice(a, b) for a, b in zip(starts, [*starts[1:], len(cells)], strict=False)]
        self.strip_low = np.array([self.low[s].min(axis=0) for s in self.strips]).reshape(-1, 2)
        self.strip_high = np.array([self.high[s].max(axis=0) for s in self.strips]).reshape(-1, 2)

    def sure_reach(self, at: np.ndarray, k: int, weights: tuple[float, float]) -> float:
        """A distance within which ``k`` points lie for sure: whole cells are added by their farthest corner until they hold enough."""
        farthest = np.maximum(np.abs(self.low - at), np.abs(self.high - at)) ** 2 @ np.array(weights)
        order = np.argsort(farthest)
        enough = np.searchsorted(np.cumsum(self.points[order]), k)
        return farthest[order[enough]] if enough < len(order) else np.inf

    def visits(self, x: np.ndarray, y: np.ndarray, reach: np.ndarray, k: int, weights: tuple[float, float]) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a position's number and a cell that may hold one of its ``k`` nearest points, by position.

        So many points lie within ``reach``, which is infinite where too few are known. Only cells of strips
        within reach are looked at, so the work for a position grows with the square root of the number of cells."""
        at = np.stack([x, y], axis=1)
        reach = np.array([self.sure_reach(p, k, weights) if math.isinf(r) else r for p, r in zip(at, reach, strict=True)]) * (1 + 1e-9)
        near = box_distances(at, self.strip_low, self.strip_high, weights) <= reach[:, None]
        positions, cells = [], []
        for number in np.flatnonzero(near.any(axis=0)):
            strip, inside = self.strips[number], np.flatnonzero(near[:, number])
            position, cell = np.nonzero(box_distances(at[inside], self.low[strip], self.high[strip], weights) <= reach[inside, None])
            positions.append(inside[position])
            cells.append(self.number[strip][cell])
        positions, cells = np.concatenate(positions), np.concatenate(cells)
        order = np.argsort(positions, kind="stable")
        return positions[order], cells[order]


def reaching_out(x: np.ndarray, y: np.ndarray, reach: np.ndarray, weights: tuple[float, float]) -> np.ndarray:
    """Numbers of the places of a cell whose reach touches or leaves its bounds. Cells never overlap, so only these have to look elsewhere."""
    gaps = (w * np.minimum(v - v.min(), v.max() - v) ** 2 for v, w in zip((x, y), weights, strict=True))
    return np.flatnonzero(np.minimum(*gaps) <= reach * (1 + 1e-9))


def number_cells(places: DataFrame, n: int, cuts_of_x: list[float], places_per_cell: int) -> DataFrame:
    """Add each place's ``strip`` and ``cell``. Cuts are approximate percentiles; they affect speed, not results.

    ``cuts_of_x`` divide the ``n`` places into ``CUTS`` parts of about equally many."""
    per_side = min(math.ceil(math.sqrt(n / places_per_cell)), math.isqrt(MOST_CELLS))
    if per_side <= 1:
        return places.withColumns({"strip": F.lit(0), "cell": F.lit(0)})
    cuts = [i / per_side for i in range(1, per_side)]
    strip_edges = [cuts_of_x[i * CUTS // per_side - 1] for i in range(1, per_side)]
    strips = places.withColumn("strip", edges_below(F.array(*[F.lit(e) for e in strip_edges]), F.col("x"), per_side))
    cell_edges = strips.groupBy("strip").agg(F.percentile_approx("y", cuts, 20 * per_side).alias("edges"))
    # At most one row for each of the per_side strips.
    placed = strips.join(F.broadcast(cell_edges), "strip")
    return placed.withColumn("cell", F.col("strip") * per_side + edges_below(F.col("edges"), F.col("y"), per_side)).drop("edges")


def with_neighbours(
    points: DataFrame, k: int, key: str, x: str, y: str, value: Column,
    weights: tuple[float, float] = (1.0, 1.0), name: str = "neighbours", places_per_cell: int = PLACES_PER_CELL,
) -> DataFrame:
    """Add the ``k`` nearest other points as an array of (``distance``, ``key``, ``value``), nearest first.

    Distance is ``weights[0] * dx² + weights[1] * dy²``; ties go to the smaller key. ``key`` is a whole number that
    never repeats, and positions are never null or NaN. Points have fewer neighbours only where there are no more."""
    keep = k + 1  # a point is among its own nearest
    points = materialize(points, "points")  # they are gathered into places, and joined to these in the end
    # -0.0 and 0.0 are one place.
    at = points.select(F.col(key).alias("key"), (F.col(x) + 0.0).alias("x"), (F.col(y) + 0.0).alias("y"), value.cast("double").alias("value"))
    smallest = F.row_number().over(Window.partitionBy("x", "y").orderBy("key"))
    places = at.withColumn("rank", smallest).where(F.col("rank") <= keep).groupBy("x", "y").agg(
        F.sort_array(F.collect_list(F.struct("key", "value"))).alias("points"))
    places = materialize(places, "places")
    n, cuts_of_x = places.agg(F.count("*"), F.percentile_approx("x", [i / CUTS for i in range(1, CUTS)], 20 * CUTS)).first()
    tasks = n // PLACES_PER_TASK + 1
    cells = materialize(number_cells(places, n, cuts_of_x, places_per_cell), "places_by_cell")
    bounds = cells.groupBy("strip", "cell").agg(
        F.min("x").alias("x0"), F.max("x").alias("x1"), F.min("y").alias("y0"), F.max("y").alias("y1"), F.sum(F.size("points")).alias("points"))
    grid = Grid(bounds.collect())  # at most MOST_CELLS rows

    found = "found array<struct<distance: double, key: bigint, value: double>>"

    def search(x: np.ndarray, y: np.ndarray, places: Places) -> tuple[pa.Array, np.ndarray]:
        """The nearest points of each position, and how far the last of them is."""
        rows, distances, numbers = nearest_points(x, y, places, keep, weights)
        ends = np.searchsorted(rows, np.arange(len(x) + 1))
        numbers = pa.array(numbers)
        structs = pa.StructArray.from_arrays(
            [pa.array(distances), places.keys.take(numbers), places.values.take(numbers)], ["distance", "key", "value"])
        full = np.diff(ends) == keep
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), structs), np.where(full, distances[ends[1:] - 1], np.inf)

    def search_own_cell(cell: pa.Table) -> pa.Table:
        places, own = Places(cell), cell.column("cell")[0].as_py()
        near, reach = search(places.x, places.y, places)
        outer = reaching_out(places.x, places.y, reach, weights)
        position, visited = grid.visits(places.x[outer], places.y[outer], reach[outer], keep, weights)
        position, visited = outer[position[visited != own]], visited[visited != own]
        ends = np.searchsorted(position, np.arange(len(places) + 1))
        visits = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(visited, pa.int32()))
        return pa.table({"x": places.x, "y": places.y, "found": near, "visits": visits})

    def search_visited(visitors: pa.Table, cell: pa.Table) -> pa.Table:
        x, y = (visitors.column(c).to_numpy() for c in ("x", "y"))
        if not len(x):
            return pa.table({"x": x, "y": y, "found": pa.array([], near_type)})
        return pa.table({"x": x, "y": y, "found": search(x, y, Places(cell))[0]})

    near_type = pa.list_(pa.struct([("distance", pa.float64()), ("key", pa.int64()), ("value", pa.float64())]))
    dealt = cells.repartition(tasks, "cell")
    first = materialize(dealt.groupBy("cell").applyInArrow(search_own_cell, f"x double, y double, {found}, visits array<int>"), "near_places")
    visitors = first.select("x", "y", F.explode("visits").alias("cell")).repartition(tasks, "cell")
    second = visitors.groupBy("cell").cogroup(dealt.groupBy("cell")).applyInArrow(search_visited, f"x double, y double, {found}")
    settled = F.size("visits") == 0
    merged = first.where(~settled).select("x", "y", "found").unionByName(second).groupBy("x", "y").agg(
        F.slice(F.sort_array(F.flatten(F.collect_list("found"))), 1, keep).alias("_found"))
    nearest = first.where(settled).select("x", "y", F.col("found").alias("_found")).unionByName(merged)
    # A spot with very many points is one row on the right; adaptive execution splits such a
    # partition of the left.
    joined = points.withColumns({"_x": F.col(x) + 0.0, "_y": F.col(y) + 0.0}).join(nearest.withColumnsRenamed({"x": "_x", "y": "_y"}), ["_x", "_y"])
    others = F.slice(F.filter("_found", lambda n: n["key"] != F.col(key)), 1, k)
    return joined.withColumn(name, others).drop("_x", "_y", "_found")
