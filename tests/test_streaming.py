"""Streaming upserts equal the batch ingest whatever the split, order or restarts."""

from __future__ import annotations

import os
import random
import tempfile

import pyarrow.parquet as pq

from shelfcast.jobs import ingest as I
from shelfcast.jobs import streaming as J
from shelfcast.sources.forecasts import FORECAST_COLUMNS
from shelfcast.sources.sales import SALES_COLUMNS
from shelfcast.streaming import upsert as U


def _split(src: str, out: str, parts: int, seed: int) -> list[str]:
    t = pq.read_table(src)
    idx = list(range(t.num_rows))
    random.Random(seed).shuffle(idx)
    names = []
    for k in range(parts):
        chunk = t.take(sorted(idx[k::parts]))
        name = os.path.join(out, f"delivery-{k:03d}.parquet")
        pq.write_table(chunk, name)
        names.append(name)
    return names


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_sales_stream_with_stop_restart_and_replay(spark, small_tables_dir):
    tables_dir = small_tables_dir
    work = tempfile.mkdtemp(prefix="shelfcast-stream-")
    files = tempfile.mkdtemp(prefix="shelfcast-split-")
    inbox = os.path.join(work, "inbox")
    os.makedirs(inbox)
    parts = _split(os.path.join(tables_dir, "pos_weekly.parquet"), files, 6, seed=3)
    random.Random(9).shuffle(parts)
    up = U.sales_upsert(os.path.join(work, "table"))
    ckpt = os.path.join(work, "ckpt")
    for p in parts[:3]:
        os.link(p, os.path.join(inbox, os.path.basename(p)))
    U.upsert_folder(spark, inbox, up, ckpt, files_per_batch=1)
    for p in parts[3:]:
        os.link(p, os.path.join(inbox, os.path.basename(p)))
    cur = U.upsert_folder(spark, inbox, up, ckpt, files_per_batch=2).select(*SALES_COLUMNS)
    want = I.ingest_pos_weekly(spark, tables_dir)
    assert _same(cur, want)
    # replaying an already merged batch changes nothing
    batch = spark.read.schema(U.SALES_SCHEMA).parquet(parts[0])
    up.merge_batch(batch, 10_000)
    assert _same(up.current(spark).select(*SALES_COLUMNS), want)
    q = up.quarantine(spark)
    assert q.count() > 0 and q.filter("reason IS NULL").count() == 0


def test_forecast_stream_job_equals_batch_ingest(spark, small_tables_dir):
    tables_dir = small_tables_dir
    got = J.stream_forecast_submissions(spark, tables_dir).select(*FORECAST_COLUMNS)
    assert _same(got, I.ingest_forecasts(spark, tables_dir))


def test_sales_stream_job_equals_batch_ingest(spark, small_tables_dir):
    got = J.upsert_pos_deliveries(spark, small_tables_dir)
    assert _same(got, I.ingest_pos_weekly(spark, small_tables_dir))


def _slice_files(state: str) -> dict[str, float]:
    out = {}
    for root, _, names in os.walk(state):
        for n in names:
            if n.endswith(".parquet"):
                out[os.path.relpath(os.path.join(root, n), state)] = os.path.getmtime(os.path.join(root, n))
    return out


def test_restatement_rewrites_only_its_slice_and_drops_committed_stages(spark):
    work = tempfile.mkdtemp(prefix="shelfcast-slice-")
    up = U.Upsert(U.SALES_UPSERT, os.path.join(work, "table"), buckets=4)
    cols = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in U.SALES_SCHEMA.fields)
    base = [dict(iri_key=s, week=1120 + w, colupc=f"{p:05d}", units=float(s + w + p), price=2.0,
                 load_ts=None, f="NONE", d=0, pr=0, vol_eq=1.0)
            for s in range(1, 4) for w in range(3) for p in range(8)]

    def frame(rows, ts):
        for r in rows:
            r["load_ts"] = ts
        names = [f.name for f in U.SALES_SCHEMA.fields]
        df = spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], cols)
        return df.select(*SALES_COLUMNS)

    import datetime as dt

    up.merge_batch(frame([dict(r) for r in base], dt.datetime(2001, 1, 1)), 0)
    before = _slice_files(up.state)
    # one key restated later: only its (week, bucket) slice may change
    late = dict(base[5])
    late["units"] = 999.0
    up.merge_batch(frame([late], dt.datetime(2001, 2, 1)), 1)
    after = _slice_files(up.state)
    changed = {os.path.dirname(k) for k in set(before) ^ set(after)}
    changed |= {os.path.dirname(k) for k in set(before) & set(after) if before[k] != after[k]}
    assert len(changed) == 1 and changed.pop().startswith(f"week={late['week']}/bucket=")
    got = {(r.iri_key, r.week, r.colupc): r.units for r in up.table(spark).collect()}
    assert len(got) == len(base) and got[(late["iri_key"], late["week"], late["colupc"])] == 999.0
    # batch 0 is committed once batch 1 runs: its stage is gone, batch 1's is kept
    assert sorted(os.listdir(os.path.join(up.staging, "direct"))) == ["batch=1", "done-1"]
    # the layout is stored with the table and wins over a later constructor value
    again = U.Upsert(U.SALES_UPSERT, os.path.join(work, "table"), buckets=16)
    again.merge_batch(frame([dict(base[0])], dt.datetime(2001, 3, 1)), 2)
    assert again.buckets == 4 and again.table(spark).count() == len(base)


def test_new_table_sizes_buckets_from_its_first_batch(spark):
    work = tempfile.mkdtemp(prefix="shelfcast-layout-")
    up = U.Upsert(U.SALES_UPSERT, os.path.join(work, "table"), slice_rows=10)
    rows = [(s, 1120, f"{p:05d}", 1.0, 2.0, "NONE", 0, 0, 1.0, None) for s in range(5) for p in range(9)]
    cols = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in U.SALES_SCHEMA.fields)
    up.merge_batch(spark.createDataFrame(rows, cols).select(*SALES_COLUMNS), 0)
    assert up.buckets == 5 and up.table(spark).count() == 45
