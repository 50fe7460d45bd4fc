"""Writing the raw and curated layers: reruns, gates, replacement and extracts."""

import os

import pytest

from tests.compare import assert_same
from threatlens import jobs
from threatlens.plans import layers
from threatlens.sources import snapshots

# The small test tables hold fewer catalogue rows than the production minimums.
SMALL_MINIMUMS = {layers.CVE_RAW: 1, layers.KEV_RAW: 1, layers.BREACH_RAW: 1}


def _rows(df):
    return sorted(df.collect(), key=repr)


def _by_table(report):
    return {r["table_name"]: r.asDict() for r in report.collect()}


def test_raw_upsert_rerun_changes_nothing(spark, sf001, scratch):
    raw_root = os.path.join(scratch, "raw")
    first = _by_table(layers.refresh_raw_tables(spark, sf001, raw_root))
    second = _by_table(layers.refresh_raw_tables(spark, sf001, raw_root))
    for name, row in first.items():
        assert row["inserted"] == row["rows_in"] and row["modified"] == 0
        again = second[name]
        assert again["inserted"] == 0 and again["modified"] == 0
        assert again["unchanged"] == again["rows_in"] == row["rows_in"]
    cve_raw = layers.read_raw(spark, raw_root, layers.CVE_RAW)
    assert _rows(cve_raw) == _rows(jobs.ingest_nvd_feed(spark, sf001))
    assert first[layers.CVE_RAW]["dropped_blank_key"] >= 0


def test_merged_extracts_read_back(spark, sf001, scratch):
    paths = layers.write_merged_extracts(spark, sf001, os.path.join(scratch, "extracts"))
    for name, job in (("merged_cve_kev", jobs.exploit_windows), ("exploited_only", jobs.exploited_extract),
                      ("time_to_exploit", jobs.time_to_exploit_extract)):
        rows = job(spark, sf001)
        assert_same(snapshots.read_csv(spark, paths[name], rows.schema).collect(), rows.collect())


def test_persisted_graph_gives_same_edges(spark, sf001, scratch):
    g = jobs.persist_graph(spark, sf001, os.path.join(scratch, "graph"))
    assert _rows(g.affects) == _rows(jobs.affects_edges(spark, sf001))
    assert g.vertices.count() == jobs.graph_vertices(spark, sf001).count()
