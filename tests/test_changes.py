"""Changes between catalogue releases, versions of streamed rows and merges into the stored graph."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same
from threatlens import jobs
from threatlens.plans import graph_store, releases
from threatlens.sources.tables import KEV_CATALOG_DDL

# Catalogue fields and what they are called once converted.
FIELDS = {"dateAdded": "date_added", "dueDate": "due_date", "product": "product", "requiredAction": "required_action",
          "vendorProject": "vendor", "vulnerabilityName": "vulnerability_name"}


def _trim(text):
    return text if text is None else text.strip()


def _changes(snapshots):
    out, before = [], {}
    for snapshot in sorted(snapshots, key=lambda s: s["snapshot_id"]):
        if None in (snapshot["catalogVersion"], snapshot["dateReleased"], snapshot["vulnerabilities"]):
            continue
        now = {_trim(e["cveID"]): [_trim(e[name]) for name in FIELDS] for e in snapshot["vulnerabilities"]
               if e and _trim(e["cveID"])}
        for cve in now.keys() | before.keys():
            fields = []
            if cve not in before:
                change = "added"
            elif cve not in now:
                change = "removed"
            elif now[cve] != before[cve]:
                change = "changed"
                fields = [name for name, a, b in zip(FIELDS.values(), now[cve], before[cve]) if a != b]
            else:
                continue
            out.append((snapshot["snapshot_id"], snapshot["catalogVersion"], cve, change, fields))
        before = now
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_catalogue_changes_on_stored_snapshots(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    expected = _changes(pq.read_table(os.path.join(base, "kev_catalog.parquet")).to_pylist())
    assert_same(jobs.kev_catalog_changes(spark, base).collect(), expected)


def _entry(cve, **fields):
    return {"cveID": cve, **{name: "x" for name in FIELDS}, **fields}


def test_catalogue_changes_of_made_up_releases(spark):
    # Made up: a withdrawn entry that returns, a repeated id, null against empty text, an incomplete and an empty release.
    releases_of = [[_entry("A"), _entry(" B "), _entry(None), _entry(" ")], None, [_entry("B", product="y"), _entry("B", product=None)],
                   [_entry("B", product="", dueDate=" x "), _entry("A", vendorProject="X")], []]
    rows = [{"snapshot_id": 10 * k, "catalogVersion": f"v{k}", "dateReleased": "d", "count": 0, "vulnerabilities": entries}
            for k, entries in enumerate(releases_of)]
    got = releases.kev_catalog_changes(spark.createDataFrame(rows, KEV_CATALOG_DDL)).collect()
    assert_same(got, _changes(rows))
    assert {(r["snapshot_id"], r["cve_id"], r["change"], *r["changed_fields"]) for r in got} == {
        (0, "A", "added"), (0, "B", "added"), (20, "A", "removed"), (20, "B", "changed", "product"),
        (30, "A", "added"), (30, "B", "changed", "product"), (40, "A", "removed"), (40, "B", "removed")}


def test_refreshed_graph_starts_from_the_curated_tables(spark, sf001):
    report = {r["kind"]: r for r in jobs.refresh_threat_graph(spark, sf001).collect()}
    stats = jobs.graph_stats(spark, sf001).collect()[0]
    assert [report[kind]["before"] for kind in graph_store.KINDS] == list(stats)
    ids = jobs.load_vulnerabilities(spark, sf001).count()
    assert report["Vulnerability"]["total"] == ids
