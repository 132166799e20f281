"""Recommendations, radio plays before listens, totals and finished sessions, on made-up listens."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
from pyspark.sql import functions as F
from tallyloom.operators import graph
from tallyloom.operators.graph import core_numbers
from tallyloom.operators.listens import last_radio_play_before_listen, listening_sessions, listening_totals
from tallyloom.streaming import jobs

SCHEMA = jobs.LISTEN_SCHEMA
START = dt.datetime(2026, 3, 2, 12)


def listen(user, track, minute, radio=0, skipped=0, late=0):
    at = None if minute is None else START + dt.timedelta(minutes=minute)
    return user, track, 0, radio, skipped, at, (at or START) + dt.timedelta(minutes=late)


def test_last_radio_play_is_strictly_earlier_and_crosses_days(spark):
    rows = [listen(1, 5, 0, radio=1), listen(2, 5, 0), listen(2, 5, 1), listen(2, 5, 5000), listen(None, 5, 4990, radio=1),
            listen(2, 6, 9), listen(2, 5, None, radio=1), listen(2, 5, 1), listen(3, 5, 9000, radio=None)]
    found = last_radio_play_before_listen(spark.createDataFrame(rows, SCHEMA)).collect()
    after = {(r.track_id, (r.listened_at - START).total_seconds() // 60): r.last_radio_at and (r.last_radio_at - START).total_seconds() // 60 for r in found}
    assert len(found) == 7 and after == {(5, 0): None, (5, 1): 0, (5, 4990): 0, (5, 5000): 4990, (6, 9): None, (5, 9000): 4990}


def test_totals_at_every_level(spark):
    rows = [listen(u, t, m, radio=r) for u, t, m, r in ((1, 5, 0, 1), (1, 5, 1, 1), (2, 5, 0, None), (None, 6, None, 0), (2, 6, 2000, 0))]
    found = {(tuple(r.grouped_by), r.day and r.day.day, r.radio, r.track_id): (r.plays, round(r.est_listeners)) for r in listening_totals(spark.createDataFrame(rows, SCHEMA)).collect()}
    expected = {}
    for n in range(8):
        names = tuple(c for i, c in enumerate(("day", "radio", "track_id")) if n >> i & 1)
        for r in rows:
            key = (names, *[v if c in names else None for c, v in (("day", r[5] and r[5].day), ("radio", r[3]), ("track_id", r[1]))])
            plays, users = expected.get(key, (0, set()))
            expected[key] = plays + 1, users | {r[0]} - {None}
    assert found == {k: (n, len(users)) for k, (n, users) in expected.items()}
    assert listening_totals(spark.createDataFrame([], SCHEMA)).collect() == []


def test_each_session_is_delivered_once_over_restarts(spark, scratch):
    rng = np.random.default_rng(3)
    rows = [listen(int(u), int(t), int(m), skipped=int(t) % 2, late=int(m) % 3)
            for u, t, m in zip(rng.integers(0, 6, 300), rng.integers(0, 9, 300), rng.integers(0, 3000, 300), strict=True)]
    rows += [listen(7, 1, 0), listen(7, 1, 30), listen(8, 1, 0), listen(8, 1, 31), listen(None, 1, 5), listen(1, 1, None), *rows[:5]]
    late = [listen(1, 3, m, late=121) for m in (10, 700)]
    rows = sorted(rows + late, key=lambda r: r[6])
    log, markers, table, dropped, checkpoint = (os.path.join(scratch, x) for x in ("log", "markers", "table", "late", "checkpoint"))
    jobs.write_marker(spark, markers, "1970-01-01 00:00:00")
    delivered = []
    for at in range(0, len(rows), 80):
        spark.createDataFrame(rows[at:at + 80], SCHEMA).coalesce(1).write.mode("append").parquet(log)
        jobs.listening_sessions_job(spark.readStream.schema(SCHEMA).parquet(log), markers, table, dropped, checkpoint)
        delivered.append({tuple(r) for r in jobs.read_finished_sessions(spark, table).collect()})
        assert delivered[-1] >= delivered[max(0, len(delivered) - 2)]
    jobs.write_marker(spark, markers, jobs.LAST_MOMENT)
    jobs.listening_sessions_job(spark.readStream.schema(SCHEMA).parquet(log), markers, table, dropped, checkpoint)
    found = sorted(tuple(r) for r in jobs.read_finished_sessions(spark, table).collect())
    on_time = spark.createDataFrame([r for r in rows if r not in late], SCHEMA)
    assert len(delivered[1]) > 0 and found == sorted(tuple(r) for r in listening_sessions(on_time).select(jobs.read_finished_sessions(spark, table).columns).collect())
    assert spark.read.parquet(dropped).agg(F.sum("late_rows")).first()[0] == 2


def test_core_numbers_equal_plain_peeling(spark):
    rng = np.random.default_rng(4)
    edges = [(int(a), int(b)) for a, b in rng.integers(0, 40, (150, 2))] + [(0, i) for i in range(40, 70)] + [(99, 99)]
    near = {v: set() for e in edges for v in e}
    for a, b in edges:
        if a != b:
            near[a].add(b)
            near[b].add(a)
    cores, k = {}, 0
    while near:
        k = max(k, min(map(len, near.values())))
        for v in [v for v, others in near.items() if len(others) <= k]:
            cores[v] = k
            for other in near.pop(v):
                near[other].discard(v)
    assert dict(map(tuple, core_numbers(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect())) == cores


def test_core_numbers_move_only_short_ids_in_rounds(spark, monkeypatch):
    tables, write = {}, graph._written
    monkeypatch.setattr(graph, "_written", lambda df, name: tables.setdefault(name, []).append(df) or write(df, name))
    monkeypatch.setattr(graph, "LISTED", 4)
    edges = [("hub", f"leaf {i}") for i in range(30)] + [("a", "b"), ("b", "c"), ("c", "a"), ("b", "a"), ("alone", "alone"), (None, "d"), (None, None)]
    found = dict(map(tuple, core_numbers(spark.createDataFrame(edges, "src string, dst string"), "src", "dst").collect()))
    assert found == {"hub": 1, **{f"leaf {i}": 1 for i in range(30)}, "a": 2, "b": 2, "c": 2, "alone": 0, "d": 0, None: 0}
    moved = [kind for name in ("core-links", "cores") for df in tables[name] for _, kind in df.dtypes]
    assert set(moved) == {"bigint", "array<bigint>", "boolean"}
