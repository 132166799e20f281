"""Streaming jobs: any batch split and any restart give the batch answer."""

from __future__ import annotations

import datetime as dt
import datetime
import os


from tallyloom.operators import listens
from tallyloom.streaming import jobs
from tallyloom.streaming.common import table_stream

SCHEMA = ("user_id long, track_id long, shared int, radio int, skipped int, "
          "listened_at timestamp_ntz, received_at timestamp_ntz")
T0 = dt.datetime(2026, 3, 1, 10, 15, 0)


def listens_rows():
    rows = []
    for i in range(60):
        listened = T0 + dt.timedelta(minutes=7 * i)
        late = dt.timedelta(hours=3) if i % 9 == 0 else dt.timedelta(seconds=30)
        rows.append((i % 5, 100 + i % 4, i % 2, i % 3 == 0, 0, listened, listened + late))
    rows.append((None, 100, None, None, None, None, T0))
    rows += rows[:6]  # redelivered copies
    return [(u, t, s, int(r) if r is not None else None, k, a, b) for u, t, s, r, k, a, b in rows]


def write_in_parts(spark, rows, folder, parts):
    df = spark.createDataFrame(rows, SCHEMA)
    size = -(-len(rows) // parts)
    for p in range(parts):
        spark.createDataFrame(rows[p * size:(p + 1) * size], SCHEMA).coalesce(1).write.parquet(f"{folder}/part{p}")
    return df


def test_play_counts_survive_batches_and_restarts(spark, scratch):
    rows = listens_rows()
    src = os.path.join(scratch, "src")
    df = write_in_parts(spark, rows[:30], f"{src}/a", 3)
    table, checkpoint = os.path.join(scratch, "plays"), os.path.join(scratch, "cp")
    jobs.track_plays_job(spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 1)
                         .parquet(f"{src}/*/*"), table, checkpoint)
    # More input arrives; the job restarts from its checkpoint.
    write_in_parts(spark, rows[30:], f"{src}/b", 2)
    jobs.track_plays_job(spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 1)
                         .parquet(f"{src}/*/*"), table, checkpoint)
    jobs.track_plays_job(spark.readStream.schema(df.schema).parquet(f"{src}/*/*"), table, checkpoint)
    expected = dict(listens.track_plays(spark.createDataFrame(rows, SCHEMA)).collect())
    assert dict(jobs.read_track_plays(spark, table).collect()) == expected


def test_hourly_plays_drop_late_rows(spark, scratch):
    rows = listens_rows()
    src = os.path.join(scratch, "src")
    df = write_in_parts(spark, rows, src, 4)
    table, cp = (os.path.join(scratch, n) for n in ("plays", "cp"))
    jobs.hourly_track_plays_job(spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 1).parquet(f"{src}/*"),
                                table, cp)
    on_time = [r for r in rows if r[5] is not None and (r[6] - r[5]).total_seconds() <= 7200]
    expected = {}
    for r in on_time:
        key = (r[5].replace(minute=0, second=0), r[1])
        expected[key] = expected.get(key, 0) + 1
    got = {(r.window_start, r.track_id): r.plays for r in jobs.read_hourly_track_plays(spark, table).collect()}
    assert got == expected
    assert jobs.read_late_rows(spark, table).first().late_rows == len(rows) - len(on_time)


def test_dedup_drops_copies_across_batches(spark, scratch):
    rows = listens_rows()
    src = os.path.join(scratch, "src")
    df = write_in_parts(spark, rows, src, 5)
    table, cp = os.path.join(scratch, "clean"), os.path.join(scratch, "cp")
    jobs.listens_dedup_job(spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 1).parquet(f"{src}/*"), table, cp)
    got = sorted(map(tuple, jobs.read_clean_listens(spark, table).collect()), key=repr)
    assert got == sorted(set(rows), key=repr)


def test_call_minutes_stream_quarantines_and_sums(spark, scratch):
    lines = [("f", "1|2|2026-02-01 10:00:00|2026-02-01 10:30:00|1"), ("f", "bad"),
             ("g", "1|3|2026-02-01 11:00:00|2026-02-01 11:45:59|1"), ("g", "4|3|2026-02-01 11:00:00|2026-02-01 11:45:59|0")]
    src = os.path.join(scratch, "src")
    for i, row in enumerate(lines):
        spark.createDataFrame([row], "file_name string, line string").write.parquet(f"{src}/p{i}")
    table, quarantine, cp = (os.path.join(scratch, n) for n in ("minutes", "quarantine", "cp"))
    schema = "file_name string, line string"
    jobs.long_distance_minutes_job(spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
                                   .parquet(f"{src}/*"), table, quarantine, cp)
    assert dict(jobs.read_long_distance_minutes(spark, table).collect()) == {"1": 75}
    assert [r.line for r in spark.read.parquet(quarantine).collect()] == ["bad"]


def test_single_file_table_streams(spark, scratch):
    path = os.path.join(scratch, "calls.parquet")
    spark.createDataFrame([("f", "x")], "file_name string, line string").coalesce(1).write.parquet(path)
    parts = [p for p in os.listdir(path) if p.endswith(".parquet")]
    single = os.path.join(path, parts[0])
    assert table_stream(spark, single).isStreaming
    assert table_stream(spark, path).isStreaming


def test_alerts_and_word_counts(spark, scratch):
    src = os.path.join(scratch, "corpus")
    spark.createDataFrame([("a", 0, "x y x"), ("a", 1, "y")], "file_name string, line_no long, line string").write.parquet(src)
    jobs.word_count_job(table_stream(spark, src), os.path.join(scratch, "wc"), os.path.join(scratch, "cp1"))
    assert dict(jobs.read_word_count(spark, os.path.join(scratch, "wc")).collect()) == {"x": 2, "y": 2}
    wsrc = os.path.join(scratch, "weather")
    spark.createDataFrame([("s", "20200101", "1", 0.0, 0.0, 41.0, 5.0, 0.0, 0.0)],
                          "station_id string, obs_date string, crx_version string, longitude double, latitude double, "
                          "tmax double, tmin double, tmean double, precip double").write.parquet(wsrc)
    jobs.extreme_day_alerts_job(table_stream(spark, wsrc), os.path.join(scratch, "alerts"), os.path.join(scratch, "cp2"))
    got = sorted(map(tuple, jobs.read_alerts(spark, os.path.join(scratch, "alerts")).collect()))
    assert got == [("s", "20200101", "Cold day"), ("s", "20200101", "Hot day")]


def test_dedup_keeps_late_originals_and_drops_late_copies(spark, scratch):
    rows = sorted(set(listens_rows()), key=lambda r: (r[6], repr(r)))
    src, table, cp = (os.path.join(scratch, n) for n in ("src", "clean", "cp"))
    for part, some in {"a": rows[10:], "b": rows[:10] + rows[10:20]}.items():  # b: late originals and copies, after a restart
        df = write_in_parts(spark, some, f"{src}/{part}", 2)
        jobs.listens_dedup_job(spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 1).parquet(f"{src}/*/*"), table, cp)
    assert sorted(map(tuple, jobs.read_clean_listens(spark, table).collect()), key=repr) == sorted(rows, key=repr)


def test_listen_half_a_second_too_late_is_set_aside(spark, scratch):
    happened = datetime.datetime(2026, 3, 1, 10)
    late = happened + datetime.timedelta(hours=2, milliseconds=500)
    rows = [(1, 7, 0, 0, 0, happened, happened + datetime.timedelta(hours=2)), (1, 7, 0, 0, 0, happened, late)]
    src, table, cp = (os.path.join(scratch, n) for n in ("src", "plays", "cp"))
    df = write_in_parts(spark, rows, src, 1)
    jobs.hourly_track_plays_job(spark.readStream.schema(df.schema).parquet(f"{src}/*"), table, cp)
    assert [r.plays for r in jobs.read_hourly_track_plays(spark, table).collect()] == [1]
    assert jobs.read_late_rows(spark, table).first().late_rows == 1


def test_compaction_gives_the_same_counts(spark, scratch):
    from tallyloom.streaming.common import compact_partials
    rows = listens_rows()
    src = os.path.join(scratch, "src")
    df = write_in_parts(spark, rows[:40], f"{src}/a", 4)
    table, cp, snaps = (os.path.join(scratch, n) for n in ("plays", "cp", "snapshots"))

    def run():
        jobs.track_plays_job(spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 1)
                             .parquet(f"{src}/*/*"), table, cp)

    run()
    first = compact_partials(spark, table, snaps, ["track_id"], ["plays"])
    write_in_parts(spark, rows[40:], f"{src}/b", 3)
    run()
    expected = dict(listens.track_plays(spark.createDataFrame(rows, SCHEMA)).collect())
    assert dict(jobs.read_track_plays(spark, table, snaps).collect()) == expected
    second = compact_partials(spark, table, snaps, ["track_id"], ["plays"])
    assert second > first >= 0
    assert compact_partials(spark, table, snaps, ["track_id"], ["plays"]) == second
    assert dict(jobs.read_track_plays(spark, table, snaps).collect()) == expected
    assert dict(jobs.read_track_plays(spark, table).collect()) == expected


def test_alerts_survive_restart_without_repeats(spark, scratch):
    schema = ("station_id string, obs_date string, crx_version string, longitude double, latitude double, "
              "tmax double, tmin double, tmean double, precip double")
    src, out, cp = (os.path.join(scratch, n) for n in ("daily", "alerts", "cp"))

    def day(i, tmax, tmin):
        return ("s", f"202001{i:02d}", "1", 0.0, 0.0, tmax, tmin, 0.0, 0.0)

    spark.createDataFrame([day(1, 41.0, 5.0), day(2, 20.0, 20.0)], schema).write.parquet(f"{src}/p1")
    stream = lambda: spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{src}/*")
    jobs.extreme_day_alerts_job(stream(), out, cp)
    spark.createDataFrame([day(3, 45.0, 9.0), day(3, 45.0, 9.0)], schema).write.parquet(f"{src}/p2")
    jobs.extreme_day_alerts_job(stream(), out, cp)
    jobs.extreme_day_alerts_job(stream(), out, cp)
    got = sorted(map(tuple, jobs.read_alerts(spark, out).collect()))
    assert got == [("s", "20200101", "Cold day"), ("s", "20200101", "Hot day"),
                   ("s", "20200103", "Cold day"), ("s", "20200103", "Cold day"),
                   ("s", "20200103", "Hot day"), ("s", "20200103", "Hot day")]


def test_replayed_dedup_batch_keeps_its_rows(spark, scratch):
    """A batch whose output was written but not committed runs again with the same input."""
    rows = sorted(set(listens_rows()), key=repr)
    src, table, cp = (os.path.join(scratch, n) for n in ("src", "clean", "cp"))
    df = write_in_parts(spark, rows + rows[:9], src, 3)

    def run():
        jobs.listens_dedup_job(spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 1).parquet(f"{src}/*"), table, cp)

    run()
    last = os.path.join(cp, "commits", "2")
    os.remove(last)
    os.remove(os.path.join(cp, "commits", ".2.crc"))
    run()
    assert os.path.exists(last)
    assert sorted(map(tuple, jobs.read_clean_listens(spark, table).collect()), key=repr) == rows


def test_restarts_neither_lose_nor_repeat_input(spark, scratch):
    call = "%d|9|2026-02-01 10:00:00|2026-02-01 10:30:00|1"
    listen = lambda track, i: (i, track, 0, 0, 0, T0, T0)
    cases = {
        "words": ("line string", [("a b",), ("b",)], [("b c",)], jobs.word_count_job,
                  jobs.read_word_count, {("a", 1), ("b", 3), ("c", 1)}),
        "calls": ("file_name string, line string", [("f", call % 1), ("f", call % 2)], [("g", call % 1)],
                  lambda s, t, cp: jobs.long_distance_minutes_job(s, t, f"{t}-bad", cp),
                  jobs.read_long_distance_minutes, {("1", 60), ("2", 30)}),
        "hours": (SCHEMA, [listen(1, 1), listen(2, 2)], [listen(1, 3)], jobs.hourly_track_plays_job,
                  jobs.read_hourly_track_plays, {(T0.replace(minute=0), 1, 2), (T0.replace(minute=0), 2, 1)}),
    }
    for name, (schema, first, later, job, read, expected) in cases.items():
        src, table, cp = (os.path.join(scratch, name, n) for n in ("src", "table", "cp"))
        for part, rows in enumerate((first, later, [])):  # the last run finds nothing new
            if rows:
                spark.createDataFrame(rows, schema).write.parquet(f"{src}/{part}")
            job(spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{src}/*"), table, cp)
        assert set(map(tuple, read(spark, table).collect())) == expected, name
