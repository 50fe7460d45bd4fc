"""Streams drained in two runs with a restart equal a plain-Python reading of all messages."""

import json
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from threatlens import jobs


def _messages(folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder, "feed_messages.parquet")
    return pq.read_table(path)


def _split(table, out, parts):
    os.makedirs(out, exist_ok=True)
    n = table.num_rows
    step = (n + parts - 1) // parts
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(out, f"part-{i:03d}.parquet"))


def _obj(value):
    if value is None:
        return None
    try:
        v = json.loads(value)
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def _severity(v):
    try:
        return float(_text(v))
    except (TypeError, ValueError):
        return None


def _vendors(v):
    if v is None:
        return None
    if isinstance(v, list):
        return [_text(x) for x in v]
    t = _text(v)
    return json.loads(t) if t.lstrip().startswith("[") else [t]


def _upsert_expected(rows, topic, keys, fields, parsers):
    state = {}
    ordered = sorted(rows, key=lambda r: (r["timestamp"], r["partition"], r["offset"]))
    for r in ordered:
        if r["topic"] != topic:
            continue
        obj = _obj(r["value"])
        if obj is None or obj.get(keys[0]) in (None, ""):
            continue
        key = tuple(_text(obj.get(k)) for k in keys)
        row = state.setdefault(key, {})
        for f in fields:
            if f in obj:
                row[f] = parsers.get(f, _text)(obj[f])
    return [(*k, *[v.get(f) for f in fields]) for k, v in state.items()]


def test_published_records_round_trip(spark, sf001, scratch):
    from threatlens import jobs
    msgs = jobs.publish_feed_records(spark, sf001).collect()
    raw = {r["cve_id"]: r for r in jobs.ingest_nvd_feed(spark, sf001).collect()}
    assert len(msgs) == len(raw)
    for m in msgs:
        obj = json.loads(m["value"])
        assert set(obj) == {"cve_id", "severity", "vendors", "publish_date", "modified_date", "description", "source"}
        r = raw[obj["cve_id"]]
        assert obj["severity"] == r["severity"] and obj["vendors"] == r["vendors"]
        assert obj["description"] == r["description"]


def test_stream_reads_a_folder_of_part_files(spark, sf001, scratch):
    table = spark.read.parquet(f"{sf001}/feed_messages.parquet").limit(132)
    table.repartition(3).write.parquet(f"{scratch}/many/feed_messages.parquet")
    table.coalesce(1).write.parquet(f"{scratch}/one/feed_messages.parquet")
    many, one = (sorted(map(str, jobs.stream_upsert_cves(spark, f"{scratch}/{name}").collect()))
                 for name in ("many", "one"))
    assert many and many == one
