"""Cleaning rules on small hand-made inputs, odd values included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from threatlens import jobs
from threatlens.functions.counts import parse_record_count
from threatlens.functions.dates import with_parsed_date
from threatlens.functions.industries import with_sector
from threatlens.functions.vendors import canonicalise_column, vendor_key, vendor_mapping
from threatlens.functions.text import strip, title_case

D = dt.date

DATE_CASES = [
    ("2021-06-30T23:59:59-08:00", D(2021, 6, 30), "iso_datetime", "success"),
    ("2021-06-30", D(2021, 6, 30), "iso_date", "success"),
    ("3/4/2020", D(2020, 3, 4), "us_slash", "success"),
    ("13/01/2020", D(2020, 1, 13), "us_slash", "success"),
    ("7/2016", D(2016, 7, 1), "month_year_slash", "success"),
    ("July 2016", D(2016, 7, 1), "text_month_year", "success"),
    ("Jul 2016", D(2016, 7, 1), "text_month_year", "success"),
    ("2016", D(2016, 1, 1), "year_only", "success"),
    ("March 5, 2018", D(2018, 3, 5), "unknown", "success"),
    ("Sept 5, 2019", D(2019, 9, 5), "unknown", "success"),
    ("03-04-2020", D(2020, 4, 3), "unknown", "success"),
    ("5.3.2020", D(2020, 3, 5), "unknown", "success"),
    ("  2022-11-16 ", D(2022, 11, 16), "iso_date", "success"),
    (None, None, None, "skipped"),
    ("", None, None, "skipped"),
    ("N/A", None, None, "skipped"),
    ("none", None, None, "skipped"),
    ("-", None, None, "skipped"),
    ("13/2016", None, "month_year_slash", "failed"),
    ("soon", None, "unknown", "failed"),
    ("2021-02-30T00:00:00", None, "iso_datetime", "failed"),
    ("2021-02-30", None, "iso_date", "failed"),
]


def test_dates(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(DATE_CASES)], "i int, raw string")
    out = with_parsed_date(df, "raw", "d", "fmt", "status").orderBy("i").collect()
    for row, (raw, date, fmt, status) in zip(out, DATE_CASES):
        assert (row["d"], row["fmt"], row["status"]) == (date, fmt, status), raw


# Alias table made up for the test, shaped like the lookup the jobs read.
ALIASES = [("cisco", "Cisco"), ("msft", "Microsoft"), ("microsoft", "Microsoft"),
           ("sun microsystems", "Oracle"), ("oracle", "Oracle"), ("other", "Unknown"), ("", "Unknown"),
           ("apache", "Apache"), ("apple", "Apple"), ("google", "Google"),
           ("progress software", "Progress Software"), ("cloud software group", "Citrix")]

VENDOR_CASES = [
    ("Cisco Systems, Inc.", "Cisco", "exact"),
    ("MSFT", "Microsoft", "exact"),
    ("Sun Microsystems", "Oracle", "exact"),
    ("other", "Unknown", "exact"),
    ("apache tomcat", "Apache", "substring"),
    ("pineapple", "Apple", "substring"),
    ("soft", "Progress Software", "substring"),
    ("oracle google", "Google", "substring"),
    ("Cloud Software Group", "Cloud", "fallback"),
    ("Acme Software Solutions Group Ltd", "Acme Software", "fallback"),
    ("d-link", "D-Link", "fallback"),
    ("red_hat", "Red_Hat", "fallback"),
    ("Zeta​ Labs", "Zeta Labs", "fallback"),
    (None, "Unknown", None),
    ("   ", "Unknown", None),
]


def test_vendors(spark):
    aliases = spark.createDataFrame(ALIASES, "alias string, canonical string")
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(VENDOR_CASES)], "i int, raw string")
    out = canonicalise_column(df, "raw", aliases, "canon", "stage").orderBy("i").collect()
    for row, (raw, canon, stage) in zip(out, VENDOR_CASES):
        assert (row["canon"], row["stage"]) == (canon, stage), raw
    mapping = vendor_mapping(df.select(F.col("raw").alias("raw_vendor")), aliases).collect()
    assert len(mapping) == len(VENDOR_CASES)


SECTOR_CASES = [("med", "Healthcare"), ("University Hospital", "Healthcare"), ("health insurance", "Healthcare"),
                ("Hospitality", "Healthcare"), ("HOS", "Hospitality"), ("credit insurance", "Insurance"),
                ("BSR", "Bsr"), ("UNKN", "Unkn"), (None, "Unknown"), ("", "Unknown"), ("  tech ", "Technology"),
                ("school district", "Education"), ("d-link works", "D-Link Works")]


def test_sectors(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(SECTOR_CASES)], "i int, raw string")
    out = with_sector(df, "raw", "sector").orderBy("i").collect()
    assert [r["sector"] for r in out] == [c[1] for c in SECTOR_CASES]


COUNT_CASES = [("12,500", 12500, "plain"), ("12.5k", 12500, "multiplier"), ("12.5 thousand", 12500, "multiplier"),
               ("7.9", 7, "plain"), ("1e3", 1000, "plain"), ("10 billion", 10_000_000_000, "multiplier"),
               ("4.1m", 4_100_000, "multiplier"), ("5 members", 5_000_000, "multiplier"),
               ("100-200", 100200, "digits"), ("about 1.5 million", 15, "digits"),
               ("0", None, None), ("-5", None, None), ("11 billion", None, None), ("unknown", None, None),
               ("?", None, None), ("nan", None, None), ("inf", None, None), (None, None, None), ("", None, None)]


def test_record_counts(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(COUNT_CASES)], "i int, raw string")
    out = df.select("i", parse_record_count(F.col("raw")).alias("p")).orderBy("i").collect()
    for row, (raw, records, rule) in zip(out, COUNT_CASES):
        assert (row["p"]["records"], row["p"]["rule"]) == (records, rule), raw


def test_text_helpers(spark):
    rows = spark.createDataFrame([("  x y\t\n",), ("​z​",), ("o'neil 3com",)], "s string") \
        .select(strip(F.col("s")).alias("a"), title_case(F.col("s")).alias("b")).collect()
    assert rows[0]["a"] == "x y"
    assert rows[1]["a"] == "​z​"
    assert rows[2]["b"] == "O'Neil 3Com"


def test_vendors_equal_a_search_through_all_names(spark, sf001):
    aliases = spark.read.parquet(f"{sf001}/vendor_aliases.parquet")
    table = {r["alias"]: r["canonical"] for r in aliases.collect()}
    names = sorted(set(table.values()), key=lambda name: (-len(name), name))
    raw = [row["vendor"] for row in jobs.ingest_kev_catalog(spark, sf001).select("vendor").distinct().collect()]
    made_up = ["Inc", "x", *(name[1:-1] for name in names), *(f"the {name} x" for name in names), *(a + b for a, b in zip(names, names[5:]))]
    df = spark.createDataFrame([(text,) for text in {*raw, *made_up}], "raw_vendor string")
    keys = {r["raw_vendor"]: r["key"] for r in df.withColumn("key", vendor_key(F.col("raw_vendor"))).collect()}
    for row in vendor_mapping(df, aliases).collect():
        key = keys[row["raw_vendor"]]
        if not (row["raw_vendor"] or "").strip():
            expected = ("Unknown", None)
        elif key in table:
            expected = (table[key], "exact")
        else:
            part = next((name for name in names if name.lower() in key or key in name.lower()), None)
            expected = (part, "substring") if part else (row["canonical_vendor"], "fallback")
        assert (row["canonical_vendor"], row["stage"]) == expected, row


def test_record_counts_are_exact(spark):
    cases = [("1.2345678 billion", 1_234_567_800, "multiplier"), ("7.9999999", 7, "plain"), ("0.9999999", None, None),
             ("1e33", None, None), ("1e99999999999", None, None), ("0.00012e5", 12, "plain"), ("-5", None, None),
             ("10000000000", 10_000_000_000, "plain"), ("10000000001", None, None), ("about 1.5 million", 15, "digits")]
    df = spark.createDataFrame(cases, "raw string, records long, rule string")
    for row in df.withColumn("found", parse_record_count(df["raw"])).collect():
        assert (row["found"]["records"], row["found"]["rule"]) == (row["records"], row["rule"]), row["raw"]
