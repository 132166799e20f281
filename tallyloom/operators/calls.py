"""Call-detail records: parsing with quarantine, per-call minutes and caller reports.

Parsing is one projection over the raw lines (no shuffle); valid and invalid lines come
out of the same pass, so a job can write both from one scan (see
:func:`tallyloom.sources.sinks.write_partitioned_by_status`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.calls import RAW_FIELDS, call_fields, call_reason, is_blank, parse_flag, parse_time
from tallyloom.functions.time import seconds_between, truncated_minutes
from tallyloom.operators.ranking import top_k

CALL_COLUMNS = ["caller", "callee", "start_ts", "end_ts", "long_distance"]


def parse_call_lines(df: DataFrame, line: str = "line", keep: Sequence[str] = ("file_name",)) -> DataFrame:
    """Every non-blank line with its typed fields, the raw ``line`` and ``reason``.

    ``reason`` is null for a valid line.  Blank lines are skipped, not quarantined.
    The fields are split and typed in projections (each computed once per line); the
    typed row then passes through a one-row generator, so that a later filter on
    ``reason`` reads the computed column instead of being rewritten into a copy of the
    whole parse below it.
    """
    fields = (df.where(~is_blank(F.col(line)))
              .select(*keep, F.col(line).alias("line"), call_fields(F.col(line)).alias("_fields")))
    raw = fields.select(*keep, "line", F.size("_fields").alias("_n"),
                        *[F.trim(F.get(F.col("_fields"), i)).alias(name) for i, name in enumerate(RAW_FIELDS)])
    typed = raw.select(*keep, "line", "_n", "caller", "callee",
                       parse_time(F.col("start_txt")).alias("start_ts"),
                       parse_time(F.col("end_txt")).alias("end_ts"),
                       parse_flag(F.col("flag_txt")).alias("long_distance"))
    row = F.struct(*[F.col(c) for c in CALL_COLUMNS],
                   call_reason(F.col("_n"), F.col("caller"), F.col("callee"), F.col("start_ts"),
                               F.col("end_ts"), F.col("long_distance")).alias("reason"))
    return typed.select(*keep, "line", F.inline(F.array(row)))


def valid_calls(parsed: DataFrame, keep: Sequence[str] = ("file_name",)) -> DataFrame:
    """The valid lines as typed calls: ``(*keep, caller, callee, start_ts, end_ts, long_distance)``."""
    return parsed.where(F.col("reason").isNull()).select(*keep, *CALL_COLUMNS)


def quarantined_lines(parsed: DataFrame, keep: Sequence[str] = ("file_name",)) -> DataFrame:
    """The invalid lines: ``(*keep, line, reason)``."""
    return parsed.where(F.col("reason").isNotNull()).select(*keep, "line", "reason")


def with_minutes(calls: DataFrame) -> DataFrame:
    """Adds ``seconds`` (wall clock, may be negative) and ``minutes`` truncated toward zero."""
    secs = seconds_between(F.col("start_ts"), F.col("end_ts"))
    return calls.withColumn("seconds", secs).withColumn("minutes", truncated_minutes(F.col("seconds")))


def _long_distance(calls: DataFrame) -> DataFrame:
    return calls.where(F.col("long_distance") == 1)


def long_distance_call_minutes(calls: DataFrame, keep: Sequence[str] = ("file_name",)) -> DataFrame:
    """One row per call flagged exactly 1: ``(*keep, caller, callee, start_ts, minutes)``."""
    return with_minutes(_long_distance(calls)).select(*keep, "caller", "callee", "start_ts", "minutes")


def heavy_long_distance_callers(calls: DataFrame, min_minutes: int = 60) -> DataFrame:
    """``(caller, total_minutes)`` for callers whose long-distance minutes reach ``min_minutes``.

    Minutes are truncated per call before summing, and the threshold applies to the final
    total only (a HAVING above the final aggregate), however the input is split.
    """
    totals = (with_minutes(_long_distance(calls)).groupBy("caller")
              .agg(F.sum("minutes").alias("total_minutes")))
    return totals.where(F.col("total_minutes") >= min_minutes)


def caller_call_summary(calls: DataFrame) -> DataFrame:
    """Per caller: calls, long-distance calls, long-distance minutes and total minutes."""
    ld = F.col("long_distance") == 1
    return with_minutes(calls).groupBy("caller").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count(F.when(ld, 1)).alias("long_distance_calls"),
        F.coalesce(F.sum(F.when(ld, F.col("minutes"))), F.lit(0).cast("long")).alias("long_distance_minutes"),
        F.sum("minutes").alias("total_minutes"),
    )


def callee_inbound_minutes(calls: DataFrame) -> DataFrame:
    """Per callee: calls received and their total minutes, any flag."""
    return with_minutes(calls).groupBy("callee").agg(
        F.count(F.lit(1)).alias("calls"), F.sum("minutes").alias("total_minutes"))


def daily_long_distance_minutes(calls: DataFrame) -> DataFrame:
    """Per calendar day of the call start: long-distance calls and their minutes."""
    return (with_minutes(_long_distance(calls)).groupBy(F.to_date("start_ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("calls"), F.sum("minutes").alias("minutes")))


def hourly_call_volume(calls: DataFrame) -> DataFrame:
    """Per wall-clock hour of the call start: calls and long-distance calls."""
    return calls.groupBy(F.hour("start_ts").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("calls"),
        F.count(F.when(F.col("long_distance") == 1, 1)).alias("long_distance_calls"))


def negative_duration_calls(calls: DataFrame, keep: Sequence[str] = ("file_name",)) -> DataFrame:
    """Valid calls whose end lies strictly before their start."""
    return calls.where(F.col("end_ts") < F.col("start_ts")).select(*keep, *CALL_COLUMNS)


def top_callers(calls: DataFrame, k: int = 20) -> DataFrame:
    """``(rank, caller, total_minutes)`` by long-distance minutes; ties by caller text."""
    totals = (with_minutes(_long_distance(calls)).groupBy("caller")
              .agg(F.sum("minutes").alias("total_minutes")))
    return top_k(totals, k, [F.col("total_minutes").desc(), F.col("caller").asc()])


def approx_distinct_callers_per_day(calls: DataFrame, lg_k: int = 14) -> DataFrame:
    """``(day, est_callers)``: HLL sketch estimate of distinct callers per start day.

    Relative standard error about 0.8% at ``lg_k=14``, so a 5% error is six of them.
    """
    return calls.groupBy(F.to_date("start_ts").alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("caller", lg_k)).cast("double").alias("est_callers"))


def approx_call_duration_quantiles(calls: DataFrame, accuracy: int = 10000) -> DataFrame:
    """``(day, p50_seconds, p95_seconds)``: approximate duration quantiles per start day."""
    secs = seconds_between(F.col("start_ts"), F.col("end_ts"))
    q = F.percentile_approx(secs, [0.5, 0.95], accuracy)
    return (calls.groupBy(F.to_date("start_ts").alias("day")).agg(q.alias("q"))
            .select("day", F.col("q")[0].cast("long").alias("p50_seconds"),
                    F.col("q")[1].cast("long").alias("p95_seconds")))


def call_duration_histogram(calls: DataFrame) -> DataFrame:
    """``(minutes, calls, long_distance_calls)``: valid calls by whole-minute length (truncated)."""
    return with_minutes(calls).groupBy("minutes").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count(F.when(F.col("long_distance") == 1, 1)).alias("long_distance_calls"))


def call_edges(calls: DataFrame) -> DataFrame:
    """Undirected call graph edges ``(src, dst)`` between caller and callee texts."""
    return calls.select(F.col("caller").alias("src"), F.col("callee").alias("dst"))


def _instants(calls: DataFrame, *keys: str) -> DataFrame:
    """How many calls start and end at each second, per ``keys``; ``(*keys, at, starts, ends)``.

    Lines equal in all five fields are one call. A call that doesn't end after its start is left
    out. The midnight before each start is listed too.
    """
    def change(at: Column, starts: int, ends: int) -> Column:
        return F.struct(at.alias("at"), F.lit(starts).alias("starts"), F.lit(ends).alias("ends"))

    midnight = F.to_date("start_ts").cast("timestamp_ntz")
    changes = F.inline(F.array(change(F.col("start_ts"), 1, 0), change(F.col("end_ts"), 0, 1), change(midnight, 0, 0)))
    return (calls.where(F.col("end_ts") > F.col("start_ts")).dropDuplicates(CALL_COLUMNS).select(*keys, changes)
            .groupBy(*keys, "at").agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends")))


def peak_concurrent_calls(calls: DataFrame) -> DataFrame:
    """``(day, peak_calls, peak_at)``: the most calls in progress at once on each day with a call, and since when.

    Days are counted apart and then raised by the calls that earlier days left open, so the only
    step over all days sees one row a day.
    """
    change = F.col("starts") - F.col("ends")
    within = F.sum(change).over(Window.partitionBy("day").orderBy("at"))
    days = (_instants(calls).withColumn("day", F.to_date("at")).withColumn("level", within)
            .groupBy("day").agg(F.sum("starts").alias("starts"), F.sum(change).alias("change"), F.max("level").alias("level"),
                                F.min(F.struct(-F.col("level"), "at"))["at"].alias("peak_at")))
    left_open = F.sum("change").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1))
    return (days.withColumn("peak_calls", F.col("level") + F.coalesce(left_open, F.lit(0)))
            .where(F.col("starts") > 0).select("day", "peak_calls", "peak_at"))


def cloned_number_suspects(calls: DataFrame) -> DataFrame:
    """Callers with calls that overlap: ``(caller, calls, overlapping_calls, most_at_once)``.

    A call overlaps another if others are in progress when it starts, or if the next thing that
    happens to its caller is another start. So calls needn't be compared in pairs, and the
    window over a caller sees one row a second at most, however many calls there are.
    """
    in_order = Window.partitionBy("caller").orderBy("at")
    moments = _instants(calls, "caller").where(F.col("starts") + F.col("ends") > 0).select(
        "caller", "starts", F.sum(F.col("starts") - F.col("ends")).over(in_order).alias("level"),
        F.lead("ends").over(in_order).alias("next_ends"))
    joined_later = (F.col("starts") == 1) & (F.col("next_ends") == 0)
    overlapping = F.when((F.col("level") > 1) | joined_later, F.col("starts")).otherwise(0)
    return moments.groupBy("caller").agg(
        F.sum("starts").alias("calls"), F.sum(overlapping).alias("overlapping_calls"),
        F.max("level").alias("most_at_once")).where(F.col("overlapping_calls") > 0)
