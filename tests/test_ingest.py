"""ARFF parsing on a small export, CSV round trip and snapshot upserts."""

import tempfile

import pytest
from pyspark.sql import functions as F
from tabclass.sources.modules import (labelled_modules, merge_snapshot, module_snapshot, read_snapshot,
                                      upsert_snapshot)

# A small export made up for the test, with a bad line (two tokens) and blank lines.
EXPORT = [
    "% comment", "@relation modules", "@attribute loc numeric", "@ATTRIBUTE 'v_g' numeric",
    "@attribute\tuniq_op numeric\r", "@attribute 'module name' string",
    "@attribute class {false,true}", "", "@data", "1.1, 1.4, 1.2, 'a, b', false",
    "% comment between rows", "72, 7, ?, x, 'TRUE'\r", "3, 4", "  ",
]


@pytest.fixture(scope="module")
def lines(spark):
    rows = [(i, "one.arff", i + 1, t) for i, t in enumerate(EXPORT)]
    rows += [(100 + i, "empty.arff", i + 1, t) for i, t in enumerate(["@relation x", "@data", "1,2"])]
    return spark.createDataFrame(rows, "line_id long, file_name string, line_no long, line string")


def test_snapshot_upsert_is_idempotent(spark):
    schema = "module_id long, measured_at timestamp, ingested_at timestamp, loc double"
    old = spark.createDataFrame([(1, "2024-01-02", "2024-01-02", 1.0)], "module_id long, measured_at string, ingested_at string, loc double")
    new = spark.createDataFrame([(1, "2024-01-01", "2024-03-01", 9.0), (2, "2024-01-01", "2024-01-01", 2.0)],
                                "module_id long, measured_at string, ingested_at string, loc double")
    cast = lambda d: d.select("module_id", *[F.col(c).cast("timestamp") for c in ("measured_at", "ingested_at")], "loc")
    merged = {r.module_id: r.loc for r in merge_snapshot(cast(old), cast(new)).collect()}
    assert merged == {1: 1.0, 2: 2.0}  # the late, older measurement does not win
    path = tempfile.mkdtemp(prefix="tabclass-snap-") + "/snap"
    upsert_snapshot(spark, cast(old), path, version=0)
    upsert_snapshot(spark, cast(new), path, version=1)
    upsert_snapshot(spark, cast(new), path, version=1)  # a replay is a no-op
    snap = {r.module_id: r.loc for r in read_snapshot(spark, path).collect()}
    assert snap == {1: 1.0, 2: 2.0}


def test_snapshot_upserts_rewrite_few_rows(spark, tmp_path):
    path, latest, written = str(tmp_path / "snap"), {}, 0
    for version in range(18):
        # Each version brings two modules of its own, a newer row of module 0, and an older one of module 1.
        rows = [(100 + version, 5, 0), (200 + version, 5, 0), (0, version, version), (1, 100 - version, version)]
        upsert_snapshot(spark, spark.createDataFrame(rows, "module_id long, measured_at long, loc long"), path, version)
        latest |= {100 + version: 0, 200 + version: 0, 0: version, 1: 0}
        written += spark.read.parquet(f"{path}/v={version:08d}").count()
        if version in (0, 2, 15, 17):
            assert sorted((r.module_id, r.loc) for r in read_snapshot(spark, path).collect()) == sorted(latest.items())
    assert written == 17 * 4 + 34


def test_convert_exports_writes_each_file_once(spark, lines, tmp_path):
    from tabclass.plans.ingest import convert_exports

    out, bad = str(tmp_path / "csv"), str(tmp_path / "bad")
    report = {r.file_name: r for r in convert_exports(lines, out, bad).collect()}
    assert report["one.arff"].rows_written == 2 and report["one.arff"].columns_written == 24
    assert "empty.arff" not in report  # no attributes: nothing written, the others still are
    back = spark.read.option("header", True).csv(out)
    assert back.count() == 2 and back.columns[-2:] == ["defects", "file_name"]
    assert spark.read.parquet(bad).count() == 2
    again = convert_exports(lines, out, bad).collect()
    assert again == [] and spark.read.option("header", True).csv(out).count() == 2
    assert spark.read.parquet(bad).count() == 2


def test_exports_are_converted_once(spark, sf001, tmp_path):
    from tabclass.plans.ingest import convert_exports
    from tabclass.sources.tables import read_table
    lines = read_table(spark, sf001, "arff_lines")
    paths = str(tmp_path / "csv"), str(tmp_path / "quarantine")
    convert_exports(lines, *paths)
    first = spark.read.option("header", True).csv(paths[0]).count()
    convert_exports(lines, *paths)
    assert spark.read.option("header", True).csv(paths[0]).count() == first > 0


def test_class_distribution_reads_three_columns(spark, sf001):
    from tabclass.plans.profiling import class_distribution
    plan = class_distribution(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "module_path" not in plan.split("Relation")[0]


def test_the_modelling_table_leaves_out_paths(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/modules.parquet")
    plan = labelled_modules(module_snapshot(rows))._jdf.queryExecution().executedPlan().toString()
    assert "branch_count" in plan and "module_path" not in plan


def test_the_latest_measurement_wins_once(spark):
    rows = spark.createDataFrame([(1, 5, "a"), (1, 7, "b"), (1, 7, "b"), (2, 1, None)], "module_id long, measured_at long, defects string")
    assert sorted(map(tuple, module_snapshot(rows).collect())) == [(1, 7, "b"), (2, 1, None)]
