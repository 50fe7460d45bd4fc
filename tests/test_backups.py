"""Backup files of any layout, loaded into the raw tables."""

import json
import os

import pytest

from threatlens.plans import layers
from threatlens.sources.backups import read_backups

# Made-up records; one leaves fields out, one sets them to null.
RECORDS = [{"cve_id": "CVE-1", "severity": 5.5, "vendors": ["Äcme", "b"]}, {"cve_id": "CVE-2", "description": "two\nlines"},
           {"cve_id": "CVE-1", "severity": None, "source": "{[\"}"}, {"cve_id": ""}, {"severity": 1}]

LAYOUTS = {
    "lines": "\n".join(map(json.dumps, RECORDS)), "lines with gaps": "\n\n".join(map(json.dumps, RECORDS)) + "\n \n",
    "array on one line": json.dumps(RECORDS), "array": json.dumps(RECORDS, indent=2, ensure_ascii=False),
    "array, a record on each line": "[\n" + ",\n".join(map(json.dumps, RECORDS)) + "\n]\n",
    "array that starts at once": "[" + "\n,".join(map(json.dumps, RECORDS)) + "]"}


def _write(folder, files):
    os.makedirs(folder, exist_ok=True)
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as file:
            file.write(text)


def test_a_broken_file_does_not_stop_the_others(spark, scratch):
    _write(f"{scratch}/in", {
        "kev_1.json": json.dumps({"cve_id": "CVE-9", "vendor": "v"}, indent=1), "KEV_2.json": "", "breach.txt": "[]",
        "cve_cut.json": "[\n" + json.dumps(RECORDS[0]) + ",\n" + json.dumps(RECORDS[1]) + "\n",
        "cve_lines.json": '{"cve_id": "CVE-5",\n{"cve_id": "CVE-6"}\n[1]\n{"cve_id": "CVE-7"} x\n{"cve_id": "CVE-8"}',
        "cve_array_line.json": '[1, 2]\n{"cve_id": "CVE-3"}\n[3]'})
    report = {tuple(row) for row in layers.load_backups(spark, f"{scratch}/in", f"{scratch}/raw").collect()}
    # of the cut array only the last line is a whole record
    assert report == {("kev", 2, 1, 0, 0, 1), ("breach", 1, 0, 0, 0, 0), ("cve", 3, 4, 7, 0, 4)}


def test_records_keep_their_order(spark, scratch):
    _write(f"{scratch}/in", {"cve_b": json.dumps(RECORDS, indent=2), "cve_a": "\n".join(map(json.dumps, RECORDS))})
    records, _ = read_backups(spark, f"{scratch}/in")
    found = [row["_fields"].get("cve_id") for row in records.orderBy("place").collect()]
    assert found == [record.get("cve_id") for record in RECORDS] * 2
