"""Nearest neighbours and the jobs that use them, against comparing everything with everything."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from taxroll.operators import neighbours
from taxroll.operators.neighbours import with_neighbours
from taxroll.plans import comparables, comparables_sql
from taxroll.plans.roll import current_parcels
from taxroll.sources.tables import read_parcels

from .helpers import assert_frames_match, duckdb_over


def clustered(rng):
    """Towns, lone farms far away, half of all points at one spot, and a street on one line."""
    towns = rng.normal(rng.integers(0, 5, (300, 1)) * 1000, 20, (300, 2)).round()
    return np.concatenate([towns, rng.integers(-90_000, 90_000, (20, 2)), np.full((500, 2), 1000), np.stack([np.zeros(200), np.arange(200) // 2], axis=1)])


def same_line(rng):
    return np.stack([np.zeros(300), rng.permutation(300) // 3], axis=1)


@pytest.mark.parametrize("layout", [clustered, same_line, lambda rng: rng.random((4, 2)), lambda rng: np.zeros((9, 2))])
@pytest.mark.parametrize("places_per_cell", [4, 100_000])
def test_neighbours_equal_brute_force(spark, layout, places_per_cell):
    rng = np.random.default_rng(5)
    at = layout(rng).astype(float)
    keys = rng.permutation(len(at)) + 7
    rows = list(zip(keys.tolist(), at[:, 0].tolist(), at[:, 1].tolist(), strict=True))
    points = spark.createDataFrame(rows, "id long, east double, north double")
    found = with_neighbours(points, 5, "id", "east", "north", F.col("id") * 2, (2.0, 3.0), places_per_cell=places_per_cell).collect()
    assert len(found) == len(rows)
    for r in found:
        distance = 2 * (at[:, 0] - r["east"]) ** 2 + 3 * (at[:, 1] - r["north"]) ** 2
        order = [i for i in np.lexsort((keys, distance)) if keys[i] != r["id"]][:5]
        assert [(n["distance"], n["key"], n["value"]) for n in r["neighbours"]] == [(distance[i], keys[i], 2 * keys[i]) for i in order]


def test_search_measures_few_cells(monkeypatch):
    """The cells to visit are those in reach, found without measuring the way to all 10,000 cells."""
    cells = [{"strip": i // 100, "cell": i, "x0": i // 100, "x1": i // 100 + 0.9, "y0": i % 100, "y1": i % 100 + 0.9, "points": 2} for i in range(10_000)]
    low = np.array([(c["x0"], c["y0"]) for c in cells])
    x, y, reach = np.array([50.5, 0.0, 99.9]), np.array([50.5, 3.2, 99.9]), np.array([1.0, 30.0, np.inf])
    grid, measured, distances = neighbours.Grid(cells), [], neighbours.box_distances

    def counted(at, low, *others):
        measured.append(len(at) * len(low))
        return distances(at, low, *others)

    monkeypatch.setattr(neighbours, "box_distances", counted)
    positions, visited = grid.visits(x, y, reach, 6, (2.0, 3.0))
    for i, at in enumerate(np.stack([x, y], axis=1)):
        gap = np.maximum(np.maximum(low - at, at - low - 0.9), 0) ** 2 @ [2.0, 3.0]
        if np.isinf(reach[i]):  # three cells of two points hold six
            reach[i] = np.sort(np.maximum(np.abs(low - at), np.abs(low + 0.9 - at)) ** 2 @ [2.0, 3.0])[2]
        assert sorted(visited[positions == i]) == np.flatnonzero(gap <= reach[i] * (1 + 1e-9)).tolist()
    assert sum(measured) < 2_000


def test_more_places_make_more_tasks(spark, monkeypatch):
    """The search is dealt out by the number of places, so that no task gets longer as a roll grows."""
    monkeypatch.setattr(neighbours, "PLACES_PER_TASK", 50)
    files, write = {}, neighbours.materialize

    def counted(df, name):
        table = write(df, name)
        files[name] = len(table.inputFiles())
        return table

    monkeypatch.setattr(neighbours, "materialize", counted)
    points = spark.range(1000).select("id", (F.col("id") * 37 % 1000).cast("double").alias("east"), F.col("id").cast("double").alias("north"))
    assert with_neighbours(points, 5, "id", "east", "north", F.col("id"), places_per_cell=5).count() == 1000
    assert files["near_places"] > 15


def test_only_places_near_the_border_look_elsewhere():
    x, y = (a.ravel().astype(float) for a in np.meshgrid(np.arange(11), np.arange(11)))
    reach = np.full(121, 12.0)  # two steps east or west, one north or south, and a little more
    reach[60] = np.inf
    found = neighbours.reaching_out(x, y, reach, (3.0, 8.0))
    inside = (x > 2) & (x < 8) & (y > 1) & (y < 9)
    inside[60] = False
    assert found.tolist() == np.flatnonzero(~inside).tolist()


def test_current_homes_carry_few_columns(spark, tiny_dir):
    """Picking the current records sorts them, so columns that no estimate needs are left out before."""
    homes = comparables.current_homes(read_parcels(spark, tiny_dir))
    assert set(homes.columns) == {*comparables.HOME_COLUMNS, "assessmentyear", "id"}
    found, whole = (comparables.comparable_valuation(h).toPandas() for h in (homes, current_parcels(spark, tiny_dir)))
    assert_frames_match(found, whole)


def test_no_points(spark):
    points = spark.createDataFrame([], "id long, east double, north double")
    assert with_neighbours(points, 5, "id", "east", "north", F.col("id")).count() == 0


@pytest.mark.parametrize("tables", ["tiny_dir", "odd_dir"])
def test_jobs_equal_their_sql(spark, tables, request):
    folder = request.getfixturevalue(tables)
    con = duckdb_over(folder)
    assert_frames_match(comparables.comparable_valuation_job(spark, folder).toPandas(), con.sql(comparables_sql.COMPARABLE_VALUATION_SQL).df())
    assert_frames_match(comparables.assessment_equity_report_job(spark, folder).toPandas(), con.sql(comparables_sql.ASSESSMENT_EQUITY_SQL).df())


def test_equity_of_two_homes(spark):
    valued = spark.createDataFrame([(100.0, 100.0, 9.0), (300.0, 200.0, 9.0), (5.0, 4.0, 8.0), (1.0, None, 8.0), (1.0, 1.0, None)],
                                   "tax_value double, estimate double, regionidzip double")
    found = {r["regionidzip"]: tuple(r)[1:] for r in comparables.assessment_equity(valued).collect()}
    assert found == {9.0: (2, 1.25, pytest.approx(20), pytest.approx(0.9375)), 8.0: (1, 1.25, 0, 1)}


def test_points_are_computed_once(spark):
    """Also where many share a place, and with -0.0 and 0.0 as one place."""
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    rows = [(i, [0.0, -0.0, 1.0, 9.0][i % 4], 0.0) for i in range(40)]
    points = spark.createDataFrame(rows, "id long, east double, north double")
    found = with_neighbours(points.mapInArrow(counted, points.schema), 3, "id", "east", "north", F.col("id"), places_per_cell=1)
    near = {r["id"]: [n["key"] for n in r["neighbours"]] for r in found.collect()}
    assert seen.value == 40 and len(near) == 40
    assert (near[0], near[1], near[39]) == ([1, 4, 5], [0, 4, 5], [3, 7, 11])
