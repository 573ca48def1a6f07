"""The bucketed current table: merges in any cut and order, re-applied batches, and rewrites
limited to the touched buckets."""

from __future__ import annotations

import os
import uuid

from taxroll.operators.current import CurrentTable, latest_per_key


def _rows():
    # Made-up records for the test: several versions per key, ties on year broken by id.
    rows = []
    for key in range(40):
        for version in range(key % 4 + 1):
            rows.append((key * 10 + version, key, 2015.0 + (version % 2), f"v{version}"))
    return rows


def test_merge_any_order_equals_latest(spark):
    schema = "id bigint, parcelid bigint, assessmentyear double, note string"
    df = spark.createDataFrame(_rows(), schema)
    expected = sorted(map(tuple, latest_per_key(df, "parcelid", ["assessmentyear", "id"]).collect()))
    root = f"{spark.conf.get('spark.checkpoint.dir')}/current-{uuid.uuid4().hex[:8]}"
    table = CurrentTable(spark, root, "parcelid", ["assessmentyear", "id"], buckets=8)
    batches = [df.where(f"id % 3 = {k}") for k in range(3)]
    for b in (batches[2], batches[0], batches[1], batches[0]):
        table.merge(b)
    got = sorted(map(tuple, table.read().select(*df.columns).collect()))
    assert got == expected


def test_small_delivery_rewrites_only_its_bucket(spark):
    schema = "id bigint, parcelid bigint, assessmentyear double, note string"
    df = spark.createDataFrame(_rows(), schema)
    root = f"{spark.conf.get('spark.checkpoint.dir')}/current-{uuid.uuid4().hex[:8]}"
    table = CurrentTable(spark, root, "parcelid", ["assessmentyear", "id"], buckets=8)
    table.merge(df)
    version = table.merge(spark.createDataFrame([(9999, 7, 2016.0, "new")], schema))
    written = [n for n in os.listdir(f"{root}/version={version:08d}") if n.startswith(CurrentTable.BUCKET)]
    assert len(written) == 1
    row = [r for r in table.read().collect() if r.parcelid == 7][0]
    assert (row.id, row.note) == (9999, "new")


def test_buckets_split_as_the_table_grows(spark):
    """Buckets keep their size, small deliveries still rewrite one file, and no row is lost or kept twice."""
    schema = "id bigint, parcelid bigint, assessmentyear double"
    root = f"{spark.conf.get('spark.checkpoint.dir')}/current-{uuid.uuid4().hex[:8]}"
    table = CurrentTable(spark, root, "parcelid", ["assessmentyear", "id"], rows_per_bucket=50)
    for first, last in ((0, 30), (20, 400), (390, 1000)):
        table.merge(spark.range(first, last).selectExpr("id + 5000 * id % 3 AS id", "id AS parcelid", "2016D AS assessmentyear"))
        assert sorted(r["parcelid"] for r in table.read().collect()) == list(range(last))
    held = table._directory()
    assert held.buckets >= 20 and max(held.rows.values()) < 150
    version = table.merge(spark.createDataFrame([(10**6, 7, 2016.0)], schema))
    files = [f for _, _, names in os.walk(f"{root}/version={version:08d}") for f in names if f.endswith(".parquet")]
    assert len(files) == 1
    assert table.read().count() == 1000 and table.read().where("parcelid = 7").first()["id"] == 10**6


def test_a_merge_that_failed_half_way_can_be_run_again(spark, monkeypatch):
    from taxroll.operators import current

    rows = spark.createDataFrame(_rows(), "id bigint, parcelid bigint, assessmentyear double, note string")
    root = f"{spark.conf.get('spark.checkpoint.dir')}/current-{uuid.uuid4().hex[:8]}"
    table = CurrentTable(spark, root, "parcelid", ["assessmentyear", "id"], rows_per_bucket=9)
    table.merge(rows.where("id % 2 = 0"))
    before = sorted(map(tuple, table.read().collect()))

    def lost(*_):
        raise OSError("made up for the test")

    with monkeypatch.context() as patch:
        patch.setattr(current, "local_frame", lost)
        try:
            table.merge(rows)
        except OSError:
            pass
    assert sorted(map(tuple, table.read().collect())) == before
    table.merge(rows)
    assert sorted(map(tuple, table.read().collect())) == sorted(map(tuple, latest_per_key(rows, "parcelid", ["assessmentyear", "id"]).collect()))
