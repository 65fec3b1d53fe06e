"""Jobs without reference SQL, checked by their laws on the smallest data folder."""

import numpy as np
import pytest

from tabclass.functions.stats import t_test_p
from tabclass.plans import feed, ingest, profiling, run_logs
from tabclass.plans.sql import load_sql
from tabclass.sources.modules import FEATURES
from tests.compare import duck_views


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def table(spark, data_dir):
    return feed.labelled(spark, data_dir).toPandas()


def test_table_profile_and_features(spark, data_dir):
    prof = feed.table_profile(spark, data_dir).collect()
    assert len(prof) == 27 and {r.n_features for r in prof} == {21}
    assert {r.n_columns for r in prof} == {27}
    assert prof[0].n_rows == spark.read.parquet(f"{data_dir}/modules.parquet").count()
    sel = feed.select_features(spark, data_dir).orderBy("position").collect()
    assert [r.feature for r in sel] == FEATURES
    assert [r.feature for r in sel if r.cast] == FEATURES[16:]


def test_csv_round_trip_types(spark, data_dir):
    types = {r.column: r.inferred_type for r in ingest.read_module_csv(spark, data_dir).collect()}
    assert all(types[c] == "double" for c in FEATURES)
    assert types["measured_at"] == "timestamp" and types["module_path"] == "string"
    assert types["module_id"] in ("int", "bigint")


def test_label_correlation_against_numpy(spark, data_dir, table):
    got = {r.feature: r for r in profiling.label_correlation(spark, data_dir).collect()}
    y = table["label"].to_numpy(dtype=float)
    for f in FEATURES:
        x = table[f].to_numpy(dtype=float)
        x = np.where(np.isnan(x), np.nanmean(x), x)
        r = np.corrcoef(x, y)[0, 1]
        assert got[f].r == pytest.approx(r, abs=1e-9)
        assert got[f].p_value == pytest.approx(t_test_p(r, len(y)), rel=1e-6, abs=1e-12)
    ranks = sorted(got.values(), key=lambda r: r.rank)
    assert [abs(r.r) for r in ranks] == sorted((abs(r.r) for r in ranks), reverse=True)


def test_approx_quartiles_rank_error(spark, data_dir, table):
    for r in profiling.approx_quartiles(spark, data_dir).collect():
        vals = np.sort(table[r.feature].dropna().to_numpy(dtype=float))
        m = len(vals)
        assert r.n == m
        for p, q in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            lo, hi = np.searchsorted(vals, q, "left"), np.searchsorted(vals, q, "right") - 1
            target = p * (m - 1)
            assert lo <= target + 0.01 * m and hi >= target - 0.01 * m


def test_eda_report_is_consistent(spark, data_dir, table):
    rows = profiling.eda_report(spark, data_dir).collect()
    assert len(rows) == 21
    for r in rows:
        assert r.n_missing + r.n == len(table)


def test_approx_auc_within_stated_error(spark, data_dir):
    exact = duck_views(data_dir).sql(load_sql("roc_auc")).df().set_index("run_id")["auc"]
    for r in run_logs.approx_roc_auc(spark, data_dir).collect():
        e = exact[r.run_id]
        if np.isnan(e):
            assert r.auc is None
        else:
            assert abs(r.auc - e) <= 0.01
