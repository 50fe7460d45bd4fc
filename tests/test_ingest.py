"""Feed ingestion against plain-Python readings of the same Parquet files."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from threatlens import jobs
from threatlens.sources.tables import NVD_PAGES_DDL

WS = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())


def pystrip(s):
    return None if s is None else s.strip(WS)


def kev_expected(base):
    rows = pq.read_table(os.path.join(base, "kev_catalog.parquet")).to_pylist()
    best = {}
    for snap in rows:
        if snap["catalogVersion"] is None or snap["dateReleased"] is None or snap["vulnerabilities"] is None:
            continue
        for pos, e in enumerate(snap["vulnerabilities"]):
            cid = pystrip(e["cveID"])
            if not cid:
                continue
            row = (cid, pystrip(e["vendorProject"]), pystrip(e["product"]), pystrip(e["vulnerabilityName"]),
                   pystrip(e["dateAdded"]), pystrip(e["dateAdded"]), pystrip(e["requiredAction"]),
                   pystrip(e["dueDate"]), "CISA_KEV")
            order = (snap["snapshot_id"], pos)
            if cid not in best or best[cid][0] < order:
                best[cid] = (order, row)
    return [r for _, r in best.values()]


EXPORT = ["organization_name", "organization_type", "type_of_breach", "reported_date", "records_impacted",
          "source", "pdf", "description", "verified", "breach_type_explanation"]


def breach_expected(base):
    rows = sorted(pq.read_table(os.path.join(base, "breach_rows.parquet")).to_pylist(), key=lambda r: r["row_no"])
    table = {}
    for r in rows:
        v = [pystrip(r[c] or "") for c in EXPORT]
        if not v[0]:
            continue
        if not v[5]:
            v[5] = "Privacy Rights Clearinghouse"
        table[(v[0], v[3])] = (v[0], v[1], v[2], v[3], v[4], "", "", v[5], v[6], v[7], v[8], v[9])
    return list(table.values())


def test_ingest_nvd(spark, scratch):
    # Made-up feed items.
    def item(cve_id, score, vendors, beside=False, text=" Text\n", modified="2024-01-02"):
        metrics = {"cvssMetricV31": [{"cvssData": {"baseScore": score}}],
                   "cvssMetricV2": [{"cvssData": {"baseScore": "5.0"}}]}
        places = [{"nodes": [{"cpeMatch": [{"criteria": f"cpe:2.3:a:{v}:x"} for v in vendors]}]}]
        cve = {"id": cve_id, "published": "2024-01-01", "lastModified": modified,
               "descriptions": [{"lang": "es", "value": "Texto"}, {"lang": "en", "value": text}]}
        outer = {"metrics": metrics, "configurations": places}
        return {"cve": cve, **outer} if beside else {"cve": {**cve, **outer}}

    items = [item("CVE-1", "9.8", ["Acme", "acme", "*", "-"]), item(" CVE-2 ", "N/A", [], beside=True),
             item("", "1.0", ["x"]), item("CVE-1", "7.5", ["b", "a"], text="New", modified="2024-02-02")]
    pages = spark.createDataFrame([{"page_id": 1, "vulnerabilities": items}], NVD_PAGES_DDL)
    pages.write.parquet(f"{scratch}/nvd_pages.parquet")
    assert_same(jobs.ingest_nvd_feed(spark, scratch).collect(), [
        ("CVE-1", 7.5, ["a", "b"], "2024-01-01", "2024-02-02", "New", "NVD"),
        ("CVE-2", 5.0, ["unknown"], "2024-01-01", "2024-01-02", "Text", "NVD")])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_kev(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(jobs.ingest_kev_catalog(spark, base).collect(), kev_expected(base))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_breach_export(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(jobs.ingest_breach_export(spark, base).collect(), breach_expected(base))


def test_extract_breach_tables(spark, scratch):
    # Made-up pages: reordered columns, a missing last cell, a blank organisation, no table.
    table = ("<table><tr><th>Year</th><th>Name of organization</th><th>Records lost</th><th>City</th></tr>"
             "<tr><td>2020</td><td>A &amp; B</td><td>12</td><td>Ulm</td></tr>"
             "<tr><td>2021</td><td> </td><td>1</td><td>Bonn</td></tr>"
             "<tr><td>2022</td><td>Cee</td><td>7</td></tr></table>")
    pages = spark.createDataFrame([(1, "u", table), (2, "v", "<p>none</p>")], "page_id long, url string, html string")
    pages.write.parquet(f"{scratch}/breach_pages.parquet")
    assert_same(jobs.extract_breach_tables(spark, scratch).collect(), [
        (1, 1, "A & B", "", "", "2020", "12", "", "Ulm"), (1, 3, "Cee", "", "", "2022", "7", "", "")])


def test_json_snapshot_round_trip_counts_malformed_lines(spark, sf001, scratch):
    import os

    from threatlens.sources.snapshots import read_json_snapshot, write_json_snapshot
    from threatlens.sources.tables import VULNERABILITIES_SCHEMA

    vulns = spark.read.parquet(os.path.join(sf001, "vulnerabilities.parquet"))
    folder = os.path.join(scratch, "snapshot")
    write_json_snapshot(vulns, folder)
    # A made-up damaged file next to the snapshot's own files.
    with open(os.path.join(folder, "part-damaged.json"), "w", encoding="utf-8") as f:
        f.write('{"cve_id": "CVE-0000-0001", "severity": \n')
    good, bad = read_json_snapshot(spark, folder, VULNERABILITIES_SCHEMA)
    assert sorted(good.collect(), key=repr) == sorted(vulns.collect(), key=repr)
    assert bad.count() == 1


def test_breach_key_is_an_argument(spark, sf001):
    import os

    from threatlens.plans.ingest import ingest_breach_export

    rows = spark.read.parquet(os.path.join(sf001, "breach_rows.parquet"))
    by_org = ingest_breach_export(rows, keys=("organisation",))
    by_org_date = ingest_breach_export(rows)
    assert by_org.count() == by_org.select("organisation").distinct().count()
    assert by_org.count() <= by_org_date.count()


def test_snapshot_rows_can_be_counted(spark, sf001, scratch):
    import os

    from threatlens.sources.snapshots import read_json_snapshot, write_json_snapshot
    from threatlens.sources.tables import VULNERABILITIES_SCHEMA

    vulns = spark.read.parquet(os.path.join(sf001, "vulnerabilities.parquet"))
    folder = os.path.join(scratch, "snapshot")
    write_json_snapshot(vulns, folder)
    good, bad = read_json_snapshot(spark, folder, VULNERABILITIES_SCHEMA)
    assert good.count() == vulns.count() and bad.count() == 0
