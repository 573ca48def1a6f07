"""The exploration reports on a table small enough to work out by hand."""

import pytest

from taxroll.operators import profile
from taxroll.plans import reports

ROWS = [
    (1, 0, "A", 0, 1.0), (2, 0, "A", 0, 2.0), (3, 0, "A", 1, 3.0), (4, 1, "B", 0, 4.0), (5, 1, "B", 1, 100.0),
    (6, 1, None, 1, None),
]
CATEGORIES, MEASURES = ["county", "pool"], ["price"]


@pytest.fixture
def read(spark):
    """The rows, and how often each was read."""
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    schema = "id long, target int, county string, pool int, price double"
    return spark.createDataFrame(ROWS, schema).mapInArrow(count, schema), lambda: seen.value / len(ROWS)


def found(report):
    rows = {(r["section"], r["subject"], r["level"], r["statistic"]): r["value"] for r in report.collect()}
    return lambda section, subject, level, *statistics: tuple(rows[section, subject, level, s] for s in statistics)


def test_univariate_report(read):
    rows, times = read
    value = found(reports.univariate_report(rows, CATEGORIES, MEASURES))
    assert times() == 2
    assert value("frequency", "county", "A", "count", "percent") == (3, 60)
    assert value("frequency", "pool", "1", "count", "percent") == (3, 50)
    assert value("summary", "price", None, "count", "mean", "min", "q25", "q50", "q75", "max") == (5, 22, 1, 2, 3, 4, 100)
    assert value("histogram", "price", "1", "lo", "hi", "count") == (1, pytest.approx(10.9), 4)
    assert value("histogram", "price", "10", "hi", "count") == (100, 1) and value("histogram", "price", "5", "count") == (0,)
    # The quartiles 2 and 4 put the fences at -1 and 7.
    assert value("box", "price", None, "n", "median", "lower_whisker", "upper_whisker", "beyond") == (5, 3, 1, 4, 1)


def test_bivariate_categorical_report(read):
    rows, times = read
    value = found(reports.bivariate_categorical_report(rows, CATEGORIES, "target"))
    assert times() == 1
    assert [value("margins", "county", level, "count")[0] for level in ("A|0", "A|1", "A|All", "All|0", "All|All")] == [3, 0, 3, 3, 5]
    assert value("expected", "county", "A|1", "observed", "expected") == (0, pytest.approx(3 * 2 / 5))
    # Each cell is 1.2 off; Yates takes 0.5 from that: 0.49 * (1/1.8 + 1/1.2 + 1/1.2 + 1/0.8).
    assert value("chi_square", "county", None, "dof", "statistic") == (1, pytest.approx(0.49 * (1 / 1.8 + 2 / 1.2 + 1 / 0.8)))
    assert value("target_rate", "pool", "1", "n", "rate", "overall_rate") == (3, pytest.approx(2 / 3), 0.5)


def test_bivariate_numeric_report(read):
    rows, times = read
    value = found(reports.bivariate_numeric_report(rows, MEASURES, "target", sample_size=2))
    assert times() == 1
    assert value("summary_by_target", "price", "0", "count", "mean", "std", "q50") == (3, 2, 1, 2)
    assert value("overall", "price", None, "overall_mean") == (22,)
    assert value("rank_sum", "price", None, "n0", "n1", "u") == (3, 2, 0)
    assert value("letter_values", "price", "1|0", "lower", "upper", "mean") == (52, 52, 52)
    assert value("sample", "price", "1|4", "value") == (4,)


def test_multivariate_report(read):
    rows, times = read
    report = reports.multivariate_report(rows, CATEGORIES, MEASURES, "target")
    value = found(report)
    assert times() == 1
    assert value("sample:county", "price", "A|0|2", "value") == (2,)
    assert value("pair_grid", "price", "0|price|1|1", "count") == (3,)
    assert value("melted_letter_values", "all_measures", "0|price|0", "lower", "mean") == (2, 2)
    # Three values 1, 2, 3 with deviation 1: the grid runs from 1 - 2h to 3 + 2h.
    h = 3**-0.2
    assert value("density:county", "price", "A|0|1", "x") == (pytest.approx(1 - 2 * h),)
    points = [value("density:county", "price", f"A|0|{i}", "x", "density") for i in range(1, 101)]
    assert sum(d for _, d in points) * (points[1][0] - points[0][0]) == pytest.approx(1, abs=0.05)


def test_wide_cross_tables_come_in_blocks(spark, monkeypatch):
    """More column levels than one row carries, with none lost."""
    monkeypatch.setattr(profile, "LEVELS_PER_BLOCK", 2)
    rows = [(r, c) for r in "xyz" for c in range(11) if (ord(r) + c) % 3]
    cells = profile.crosstab(spark.createDataFrame(rows + rows[:4], "r string, c int"), "r", "c").collect()
    assert sorted(map(tuple, cells)) == sorted((r, c, rows.count((r, c)) + rows[:4].count((r, c))) for r in "xyz" for c in range(11))
