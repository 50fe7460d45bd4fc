"""Breaches of two sources in one table, feeds published with backups, and the likelihood of exploitation."""

import json
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from threatlens import jobs
from threatlens.plans import cleaning, ingest, likelihood
from threatlens.sources.tables import  read_table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_merged_breaches_hold_the_export_first(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    merged = jobs.merge_breach_sources(spark, base).orderBy("id").collect()
    assert [r["id"] for r in merged] == list(range(1, len(merged) + 1))
    export = jobs.clean_breaches(spark, base).collect()
    assert_same([tuple(r)[:7] for r in merged if r["in_export"]], export)
    keys = [(r["organisation"].strip().lower(), r["breach_date"]) for r in merged]
    assert len(set(keys)) == len(keys)
    pages = ingest.extract_breach_tables(spark.read.parquet(os.path.join(base, "breach_pages.parquet")))
    alone = cleaning.distinct_breaches(pages.withColumn("first_row_no", F.struct("page_id", "row_index"))).collect()
    assert {key for key, r in zip(keys, merged) if r["in_pages"]} == {
        (r["organisation"].strip().lower(), r["breach_date"]) for r in alone}


def test_a_breach_in_both_sources_keeps_its_export_row(spark):
    # Made-up breaches.
    columns = "organisation string, industry string, breach_type string, breach_date string, records_exposed string, state string"
    export = spark.createDataFrame([("Acme", "MED", "HACK", "2020-01-02", "", "", 5), ("Beta", "", "", "", "7", "", 3)],
                                   columns + ", first_row_no long")
    pages = spark.createDataFrame([(" ACME ", "", "DISC", "January 2, 2020", "10", "CA", 1, 2), ("Gamma", "", "", "", "1", "", 1, 1),
                                   ("gamma", "", "", "", "2", "", 2, 1), ("n/a", "", "", "", "", "", 0, 1)],
                                  columns + ", page_id long, row_index int")
    rows = cleaning.merge_breach_sources(export, pages).orderBy("id").collect()
    assert [(r["id"], r["organisation"], r["records_exposed"], r["in_export"], r["in_pages"]) for r in rows] == [
        (1, "Beta", 7, True, False), (2, "Acme", None, True, True), (3, "Gamma", 1, False, True)]
    assert cleaning.merge_breach_sources(export.limit(0), pages.limit(0)).count() == 0


def _share_in_order(listed, values):
    """Share of pairs of a listed and an unlisted CVE in which the listed one has the greater value."""
    ranks, n = pd.Series(values).rank(), listed.sum()
    return (ranks[listed].sum() - n * (n + 1) / 2) / (n * (len(listed) - n))


def test_likelihood_ranks_at_least_as_severity_does(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    severity = spark.read.parquet(os.path.join(base, "vulnerabilities.parquet")).select("cve_id", F.col("severity").cast("double"))
    rows = jobs.exploitation_likelihood(spark, base).join(severity, "cve_id").toPandas()
    assert len(rows) == severity.count() and rows["likelihood"].between(0, 1).all()
    by_severity = _share_in_order(rows["listed"], rows["severity"].fillna(-1))
    assert _share_in_order(rows["listed"], rows["likelihood"]) > by_severity - 0.02
    assert rows["likelihood"].mean() == pytest.approx(rows["listed"].mean(), rel=0.1)


def test_own_entry_has_no_influence_on_the_likelihood(spark, sf001):
    vulns, exploited = (spark.read.parquet(os.path.join(sf001, f"{name}.parquet")) for name in (
        "vulnerabilities", "exploited_vulnerabilities"))

    def scores(catalogue):
        labelled = likelihood.with_listed(vulns, catalogue)
        return {r["cve_id"]: r["likelihood"] for r in likelihood.score(labelled, likelihood.learn(labelled)).collect()}

    before = scores(exploited)
    entry = exploited.join(vulns.select("cve_id"), "cve_id").orderBy("cve_id").select("cve_id").first()[0]
    after = scores(exploited.where(F.col("cve_id") != entry))
    assert after[entry] == pytest.approx(before[entry], abs=1e-9)
    assert any(abs(after[cve] - before[cve]) > 1e-6 for cve in before)


def test_likelihood_of_unknown_values_and_without_any_cve(spark, sf001):
    vulns = spark.read.parquet(os.path.join(sf001, "vulnerabilities.parquet"))
    labelled = likelihood.with_listed(vulns, vulns.where("severity > 9").select("cve_id"))
    further = spark.createDataFrame([("CVE-new", None, "never seen", None, None, None), (None,) * 6], vulns.schema)
    rows = likelihood.score(further, likelihood.learn(labelled)).collect()
    assert len(rows) == 2 and all(0 < r["likelihood"] < 1 for r in rows)
    nothing = likelihood.learn(labelled.limit(0))
    assert [r["likelihood"] for r in likelihood.score(further, nothing).collect()] == [0, 0]
