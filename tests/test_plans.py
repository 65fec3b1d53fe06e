"""Physical-plan checks: relational jobs stay in the JVM and read only what they need."""

import pytest

from tabclass.plans import feed, profiling, run_logs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [run_logs.evaluate, run_logs.roc_curve, run_logs.metrics_by_system,
                                 feed.labelled, feed.duplicate_measurements,
                                 profiling.class_histograms])
def test_no_row_at_a_time_python(spark, data_root, job):
    p = plan(job(spark, f"{data_root}/sf0.001"))
    assert "BatchEvalPython" not in p


def test_scan_reads_only_needed_columns(spark, data_root):
    p = plan(feed.duplicate_measurements(spark, f"{data_root}/sf0.001"))
    scan = [line for line in p.splitlines() if "FileScan parquet" in line][0]
    assert "loc" not in scan.split("]")[0] and "module_id" in scan


def test_profiling_report_tables_are_written(spark, data_root, tmp_path):
    table = feed.labelled_table(spark, f"{data_root}/sf0.001")
    paths = profiling.write_eda_reports(table, str(tmp_path / "eda"))
    assert set(paths) == {"feature_summary", "class_distribution", "class_histograms",
                          "outlier_boxplot_stats", "correlation_matrix"}
    assert spark.read.parquet(paths["class_distribution"]).count() == 2
    assert spark.read.parquet(paths["correlation_matrix"]).count() == 210
