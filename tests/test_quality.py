"""Audit queries against plain-Python counts over the same inputs."""

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from threatlens import jobs
from threatlens.functions.text import digest
from threatlens.operators.ordering import with_previous

FOLDERS = ["sf0.01", "odd"]


def _base(folder):
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


@pytest.mark.parametrize("folder", FOLDERS)
def test_cve_kev_overlap(spark, folder):
    base = _base(folder)
    nvd = {r["cve_id"] for r in jobs.ingest_nvd_feed(spark, base).collect() if r["cve_id"] is not None}
    kev = {r["cve_id"] for r in jobs.ingest_kev_catalog(spark, base).collect() if r["cve_id"] is not None}
    unmatched = sorted(kev - nvd)
    row = jobs.cve_kev_overlap(spark, base).collect()[0]
    assert (row["kev_total"], row["matched"], row["unmatched"]) == (len(kev), len(kev & nvd), len(unmatched))
    assert list(row["sample_unmatched"]) == unmatched[:5]


@pytest.mark.parametrize("folder", FOLDERS)
def test_vendor_name_comparison(spark, folder):
    base = _base(folder)
    nvd = Counter(v for r in jobs.ingest_nvd_feed(spark, base).collect() for v in (r["vendors"] or []))
    kev = Counter(r["vendor"] for r in jobs.ingest_kev_catalog(spark, base).collect() if r["vendor"] is not None)

    def top(counter):
        return sorted(counter.items(), key=lambda kv: (-kv[1], kv[0]))[:20]

    a, b = top(nvd), top(kev)
    expected = []
    for i in range(max(len(a), len(b))):
        left = a[i] if i < len(a) else (None, None)
        right = b[i] if i < len(b) else (None, None)
        expected.append((i + 1, left[0], left[1], right[0], right[1]))
    got = [tuple(r) for r in jobs.vendor_name_comparison(spark, base).collect()]
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_raw_industry_counts(spark, folder):
    base = _base(folder)
    rows = pq.read_table(os.path.join(base, "breach_rows.parquet")).to_pylist()
    parsed = {r["row_no"]: r["records"] for r in jobs.standardise_record_counts(spark, base).collect()}
    count, records = Counter(), Counter()
    for r in rows:
        t = r["organization_type"]
        count[t] += r["organization_name"] is not None
        records[t] += parsed[r["row_no"]] or 0
    expected = {(t, count[t], records[t]) for t in count}
    got = {tuple(r) for r in jobs.raw_industry_counts(spark, base).collect()}
    assert got == expected


def _breach_lines(spark, base):
    from threatlens.plans.ingest import breach_export_lines
    from threatlens.sources.tables import BREACH_ROWS, read_table

    return sorted(breach_export_lines(read_table(spark, base, BREACH_ROWS)).collect(), key=lambda r: r["row_no"])


@pytest.mark.parametrize("folder", FOLDERS)
def test_load_audit_matches_sequential_upserts(spark, folder):
    from threatlens.plans.ingest import BREACH_RAW_COLUMNS

    base = _base(folder)
    table, counts = {}, Counter()
    for line in _breach_lines(spark, base):
        counts["rows_in"] += 1
        if line["organisation"] == "":
            counts["skipped"] += 1
            continue
        key = (line["organisation"], line["breach_date"])
        values = tuple(line[c] for c in BREACH_RAW_COLUMNS)
        if key not in table:
            counts["inserted"] += 1
        elif table[key] != values:
            counts["modified"] += 1
        else:
            counts["unchanged"] += 1
        table[key] = values
    row = jobs.load_audit(spark, base).collect()[0].asDict()
    assert row == {"rows_in": counts["rows_in"], "inserted": counts["inserted"], "modified": counts["modified"],
                   "unchanged": counts["unchanged"], "skipped": counts["skipped"], "errors": 0}


def test_load_audit_shuffles_each_line_twice(spark):
    plan = jobs.load_audit(spark, _base("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan
    assert plan.count("Exchange hashpartitioning") == 2


@pytest.mark.parametrize("bucket_rows", [1, 3, 1000])
def test_previous_row_of_a_key(spark, bucket_rows):
    # made-up rows: one key has half of them, keys and values may be null, and positions have gaps
    rows = [(None if k % 7 == 1 else "hot" if k % 2 else f"k{k % 5}", k % 3 or None, 3 * k, None if k % 4 == 1 else f"v{k}")
            for k in range(60)]
    last, expected = {}, set()
    for name, part, at, value in rows:
        expected.add((name, part, at, value, last.get((name, part))))
        last[name, part] = value
    df = spark.createDataFrame(rows, "name string, part int, at long, value string").repartition(3)
    found = with_previous(df, ["name", "part"], "at", F.col("value"), "before", bucket_rows)
    assert found.columns == [*df.columns, "before"]
    found = [tuple(row) for row in found.collect()]
    assert len(found) == len(rows) and set(found) == expected
    # a row without a position follows no other and comes before the rest
    df = spark.createDataFrame([("a", None, "x"), ("a", 5, "y"), ("b", 0, "z")], "name string, at long, value string")
    found = with_previous(df, ["name"], "at", F.col("value"), "before", bucket_rows).collect()
    assert {tuple(row) for row in found} == {("a", None, "x", None), ("a", 5, "y", "x"), ("b", 0, "z", None)}


def test_digests_tell_borders_apart(spark):
    rows = [("ab", "c"), ("a", "bc"), ("", "abc"), ("a,b", "c"), ("a", "b,c"), ("é", ""), ("", "é"), ("ab", "c")]
    found = spark.createDataFrame(rows, "a string, b string").select(digest(F.col("a"), F.col("b")).alias("d")).collect()
    assert len({bytes(row["d"]) for row in found}) == len(set(rows))


@pytest.mark.parametrize("folder", FOLDERS)
def test_extraction_audit(spark, folder):
    base = _base(folder)
    import re

    from threatlens.functions.text import WHITE_SPACE

    # Java writes code points as \x{hh}; Python's re wants \uhhhh.
    space = re.compile(re.sub(r"\\x\{([0-9A-Fa-f]+)\}", lambda m: "\\u" + m.group(1).zfill(4), WHITE_SPACE))

    def blank(v):
        return v is None or space.sub("", v) == ""

    pages = pq.read_table(os.path.join(base, "nvd_pages.parquet")).to_pylist()
    nvd = [((item or {}).get("cve") or {}).get("id") for p in pages for item in (p["vulnerabilities"] or [])]
    catalog = pq.read_table(os.path.join(base, "kev_catalog.parquet")).to_pylist()
    kev = [e["cveID"] for s in catalog
           if s["catalogVersion"] is not None and s["dateReleased"] is not None and s["vulnerabilities"] is not None
           for e in s["vulnerabilities"]]
    breach = [r["organization_name"] for r in pq.read_table(os.path.join(base, "breach_rows.parquet")).to_pylist()]
    expected = {(name, len(keys), len(keys) - sum(map(blank, keys)), sum(map(blank, keys)), 0)
                for name, keys in [("nvd", nvd), ("kev", kev), ("breach", breach)]}
    got = {tuple(r) for r in jobs.extraction_audit(spark, base).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_cleaning_funnel_adds_up(spark, folder):
    base = _base(folder)
    rows = {r["dataset"]: r.asDict() for r in jobs.cleaning_funnel(spark, base).collect()}
    assert rows["cve"]["raw"] == jobs.ingest_nvd_feed(spark, base).count()
    assert rows["kev"]["raw"] == jobs.ingest_kev_catalog(spark, base).count()
    assert rows["breach"]["raw"] == jobs.ingest_breach_export(spark, base).count()
    assert rows["cve"]["final"] == jobs.clean_vulnerabilities(spark, base).count()
    assert rows["kev"]["final"] == jobs.clean_exploited(spark, base).count()
    assert rows["breach"]["final"] == jobs.clean_breaches(spark, base).count()
    for r in rows.values():
        assert r["raw"] == r["dropped"] + r["duplicates"] + r["final"]


def _rule_values(spark, texts, rule):
    """Apply one Spark rule to each distinct text; a dict text -> result."""
    from pyspark.sql import functions as F

    from threatlens.functions.counts import record_count
    from threatlens.functions.dates import with_parsed_date
    from threatlens.functions.industries import with_sector

    df = spark.createDataFrame([(t,) for t in sorted(set(texts), key=repr)], "t string")
    if rule == "date":
        out = with_parsed_date(df, "t", "v")
    elif rule == "sector":
        out = with_sector(df, "t", "v")
    else:
        out = df.withColumn("v", record_count(F.col("t")))
    return {r["t"]: r["v"] for r in out.collect()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_clean_breaches_matches_sequential_cleaning(spark, folder):
    import re

    from threatlens.functions.text import WHITE_SPACE
    from threatlens.plans.ingest import BREACH_RAW_COLUMNS

    base = _base(folder)
    space = re.compile(re.sub(r"\\x\{([0-9A-Fa-f]+)\}", lambda m: "\\u" + m.group(1).zfill(4), WHITE_SPACE))

    def strip(t):
        return re.sub(f"^{space.pattern}+|{space.pattern}+$", "", t)

    # The raw table: the last line of each (organisation, date) key, ordered by the key's first line.
    last, first = {}, {}
    for line in _breach_lines(spark, base):
        if line["organisation"] == "":
            continue
        key = (line["organisation"], line["breach_date"])
        last[key] = {c: line[c] for c in BREACH_RAW_COLUMNS}
        first.setdefault(key, line["row_no"])
    raw = [last[k] for k in sorted(last, key=first.get)]
    kept = [r for r in raw if strip(r["organisation"]).lower() not in ("", "unknown", "n/a", "-")]
    sector_text = [r["breach_type"] if r["industry"] == "" else r["industry"] for r in kept]
    dates = _rule_values(spark, [r["breach_date"] for r in kept], "date")
    sectors = _rule_values(spark, sector_text, "sector")
    counts = _rule_values(spark, [r["records_exposed"] for r in kept], "count")
    expected, seen = [], set()
    for r, s in zip(kept, sector_text):
        org = r["organisation"][:500]
        key = (strip(org).lower(), dates[r["breach_date"]])
        if key in seen:
            continue
        seen.add(key)
        expected.append((len(expected) + 1, org, sectors[s], r["breach_type"], dates[r["breach_date"]],
                         counts[r["records_exposed"]], r["state"]))
    got = sorted(tuple(r) for r in jobs.clean_breaches(spark, base).collect())
    assert got == expected


def _vendor_values(spark, base, texts):
    from threatlens.functions.vendors import vendor_mapping
    from threatlens.sources.tables import VENDOR_ALIASES, read_table

    df = spark.createDataFrame([(t,) for t in sorted(set(texts), key=repr)], "raw_vendor string")
    mapping = vendor_mapping(df, read_table(spark, base, VENDOR_ALIASES))
    return {r["raw_vendor"]: r["canonical_vendor"] for r in mapping.collect()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_clean_vulnerabilities_row_by_row(spark, folder):
    import decimal

    base = _base(folder)
    raw = jobs.ingest_nvd_feed(spark, base).collect()
    firsts = [r["vendors"][0] if r["vendors"] else None for r in raw]
    vendors = _vendor_values(spark, base, firsts)
    dates = _rule_values(spark, [r["publish_date"] for r in raw] + [r["modified_date"] for r in raw], "date")

    def score(s):
        if s is None or not 0 <= s <= 10:
            return None
        return decimal.Decimal(repr(s)).quantize(decimal.Decimal("0.1"), rounding=decimal.ROUND_HALF_EVEN)

    expected = sorted((r["cve_id"], score(r["severity"]), vendors[f], dates[r["publish_date"]],
                       dates[r["modified_date"]], r["description"][:2000])
                      for r, f in zip(raw, firsts) if r["cve_id"] and r["cve_id"].strip())
    got = sorted(tuple(r) for r in jobs.clean_vulnerabilities(spark, base).collect())
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_clean_exploited_row_by_row(spark, folder):
    base = _base(folder)
    raw = jobs.ingest_kev_catalog(spark, base).collect()
    texts = [r["date_added"] if r["exploitation_date"] in (None, "") else r["exploitation_date"] for r in raw]
    vendors = _vendor_values(spark, base, [r["vendor"] for r in raw])
    dates = _rule_values(spark, texts, "date")
    expected = sorted((r["cve_id"], vendors[r["vendor"]], r["product"], r["vulnerability_name"], dates[t],
                       None if r["required_action"] is None else r["required_action"][:1000])
                      for r, t in zip(raw, texts))
    got = sorted(tuple(r) for r in jobs.clean_exploited(spark, base).collect())
    assert got == expected
