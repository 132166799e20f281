"""Per-track and per-user metrics of a listening log.

Log columns: ``user_id, track_id, shared, radio, skipped, listened_at, received_at``.
Flags are summed as integers (a null flag adds 0), never tested, and every row is a
listen, redelivered copies included.  A few tracks hold a large share of all rows; every
metric is a built-in aggregate with a partial step before the shuffle, so a hot track
costs one row per partition at the exchange.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.time import week_start
from tallyloom.operators.ranking import top_k
from tallyloom.session import shared_dir

LISTEN_COLUMNS = ["user_id", "track_id", "shared", "radio", "skipped", "listened_at", "received_at"]


def flag_sum(col: str) -> Column:
    """Sum of a 0/1 flag as a 64-bit integer; nulls add 0 and an empty group gives 0."""
    return F.coalesce(F.sum(F.col(col).cast("long")), F.lit(0).cast("long"))


def _on_radio() -> Column:
    return F.col("radio") == 1


def track_plays(df: DataFrame) -> DataFrame:
    """``(track_id, plays)``: rows per track."""
    return df.groupBy("track_id").agg(F.count(F.lit(1)).alias("plays"))


def track_shares(df: DataFrame) -> DataFrame:
    """``(track_id, shares)``: sum of the shared flag; 0 for a track never shared."""
    return df.groupBy("track_id").agg(flag_sum("shared").alias("shares"))


def track_radio_plays(df: DataFrame) -> DataFrame:
    """``(track_id, radio_plays)``: sum of the radio flag; 0 for a track never on radio."""
    return df.groupBy("track_id").agg(flag_sum("radio").alias("radio_plays"))


def track_radio_skips(df: DataFrame) -> DataFrame:
    """``(track_id, radio_skips)`` over radio listens only.

    The radio filter runs before grouping, so a track never on radio has no row at all
    (a conditional sum over every row would wrongly give it a 0).
    """
    return df.where(_on_radio()).groupBy("track_id").agg(flag_sum("skipped").alias("radio_skips"))


def track_unique_listeners(df: DataFrame) -> DataFrame:
    """``(track_id, listeners)``: exact distinct non-null users per track."""
    return df.groupBy("track_id").agg(F.count_distinct("user_id").alias("listeners"))


def track_listening_summary(df: DataFrame) -> DataFrame:
    """All five track metrics in one pass; ``radio_skips`` is null without radio listens."""
    return df.groupBy("track_id").agg(
        F.count(F.lit(1)).alias("plays"),
        flag_sum("shared").alias("shares"),
        flag_sum("radio").alias("radio_plays"),
        F.sum(F.when(_on_radio(), F.coalesce(F.col("skipped").cast("long"), F.lit(0).cast("long"))))
        .alias("radio_skips"),
        F.count_distinct("user_id").alias("listeners"),
    )


def track_skip_rate(df: DataFrame) -> DataFrame:
    """``(track_id, radio_listens, radio_skips, skip_rate)`` for tracks played on radio."""
    return (df.where(_on_radio()).groupBy("track_id")
            .agg(F.count(F.lit(1)).alias("radio_listens"), flag_sum("skipped").alias("radio_skips"))
            .withColumn("skip_rate", F.col("radio_skips").cast("double") / F.col("radio_listens")))


def top_tracks(df: DataFrame, k: int = 100) -> DataFrame:
    """``(rank, track_id, plays)`` for the ``k`` most played tracks; ties by smaller id."""
    return top_k(track_plays(df), k, [F.col("plays").desc(), F.col("track_id").asc()])


def user_listening_summary(df: DataFrame) -> DataFrame:
    """Per non-null user: plays, distinct tracks, shares, first and last listen."""
    return (df.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("track_id").alias("tracks"),
        flag_sum("shared").alias("shares"),
        F.min("listened_at").alias("first_listen"),
        F.max("listened_at").alias("last_listen"),
    ))


def daily_listening(df: DataFrame) -> DataFrame:
    """Per calendar day of ``listened_at``: plays, distinct listeners, distinct tracks."""
    return (df.where(F.col("listened_at").isNotNull())
            .groupBy(F.to_date("listened_at").alias("day")).agg(
                F.count(F.lit(1)).alias("plays"),
                F.count_distinct("user_id").alias("listeners"),
                F.count_distinct("track_id").alias("tracks"),
            ))


def track_daily_plays(df: DataFrame) -> DataFrame:
    """``(day, track_id, plays)``: listens per track and calendar day of ``listened_at``."""
    return (df.where(F.col("listened_at").isNotNull())
            .groupBy(F.to_date("listened_at").alias("day"), "track_id")
            .agg(F.count(F.lit(1)).alias("plays")))


def approx_track_listeners(df: DataFrame, lg_k: int = 14) -> DataFrame:
    """``(track_id, est_listeners)``: HLL sketch estimate of distinct users per track.

    A sketch with ``2**lg_k`` buckets has a relative standard error of about
    ``1.04 / sqrt(2**lg_k)`` (0.8% at 14), so a 5% error is six standard errors away.
    Sketches start in a sparse, exact mode, so the many small tracks stay cheap.
    """
    return df.groupBy("track_id").agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)), F.lit(0))
        .cast("double").alias("est_listeners"))


def daily_listener_sketches(df: DataFrame, lg_k: int = 14) -> DataFrame:
    """``(day, track_id, listeners_sketch)``: a storable HLL sketch of each day's listeners.

    Kept as a table, these answer distinct listeners over any range of days without
    reading the log again: see :func:`listeners_from_sketches`.
    """
    return (df.where(F.col("listened_at").isNotNull())
            .groupBy(F.to_date("listened_at").alias("day"), "track_id")
            .agg(F.hll_sketch_agg("user_id", lg_k).alias("listeners_sketch")))


def listeners_from_sketches(sketches: DataFrame) -> DataFrame:
    """``(track_id, est_listeners)`` over all days present in a sketch table (union, then estimate)."""
    return sketches.groupBy("track_id").agg(
        F.hll_sketch_estimate(F.hll_union_agg("listeners_sketch")).cast("double").alias("est_listeners"))


def daily_track_metrics(df: DataFrame, day: Column) -> DataFrame:
    """Additive per-track metrics of each ``day``: plays, shares, radio plays, radio skips."""
    return df.groupBy(day.alias("day"), F.col("track_id")).agg(
        F.count(F.lit(1)).alias("plays"),
        flag_sum("shared").alias("shares"),
        flag_sum("radio").alias("radio_plays"),
        F.coalesce(F.sum(F.when(_on_radio(), F.coalesce(F.col("skipped").cast("long"), F.lit(0).cast("long")))),
                   F.lit(0).cast("long")).alias("radio_skips"),
    )


def weekly_track_charts(df: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most played tracks of each week (Monday to Sunday), ties by smaller id.

    Redelivered copies count once. ``previous_rank`` is the rank in the week before, null for a
    track outside that chart; ``best_rank`` and ``weeks_on_chart`` cover the charts so far. Spark
    keeps ``k`` tracks a task before it ranks a week, so a week never meets in one task.
    """
    played = (df.where(F.col("listened_at").isNotNull()).dropDuplicates(LISTEN_COLUMNS)
              .groupBy(week_start(F.col("listened_at")).alias("week_start"), "track_id")
              .agg(F.count(F.lit(1)).alias("plays"), F.count_distinct("user_id").alias("listeners")))
    by_plays = Window.partitionBy("week_start").orderBy(F.desc("plays"), "track_id")
    chart = played.withColumn("rank", F.row_number().over(by_plays)).where(F.col("rank") <= k)
    so_far = Window.partitionBy("track_id").orderBy("week_start")
    week_before = F.lag("week_start").over(so_far) == F.date_sub("week_start", 7)
    return chart.select(
        "week_start", "rank", "track_id", "plays", "listeners",
        F.when(week_before, F.lag("rank").over(so_far)).alias("previous_rank"),
        F.min("rank").over(so_far).alias("best_rank"),
        F.count(F.lit(1)).over(so_far).cast("int").alias("weeks_on_chart"))


def listening_sessions(df: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions of each user: listens that start at most ``gap_minutes`` after the one before.

    Listens without a user or time take no part, and redelivered copies count once. Listens in
    one slot of ``gap_minutes`` always share a session, so they are combined first. The window
    over a user then sees one row a slot, however much the user listened.
    """
    into_day = F.hour("listened_at") * 3600 + F.minute("listened_at") * 60 + F.second("listened_at")
    slot = F.struct(F.to_date("listened_at").alias("day"), F.floor(into_day / (gap_minutes * 60)).alias("part"))
    shared_dir(df.sparkSession)
    tracks = (df.where(F.col("user_id").isNotNull() & F.col("listened_at").isNotNull()).dropDuplicates(LISTEN_COLUMNS)
              .groupBy("user_id", slot.alias("slot"), "track_id")
              .agg(F.min("listened_at").alias("first"), F.max("listened_at").alias("last"),
                   F.count(F.lit(1)).alias("plays"), flag_sum("skipped").alias("skips"))).checkpoint()
    in_order = Window.partitionBy("user_id").orderBy("first")
    slots = (tracks.groupBy("user_id", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
             .withColumn("before", F.lag("last").over(in_order)))
    goes_on = F.col("first") - F.make_dt_interval(mins=F.lit(gap_minutes)) <= F.col("before")
    opened = F.when(F.coalesce(goes_on, F.lit(False)), None).otherwise(F.col("first"))
    starts = slots.select("user_id", "slot", opened.alias("opened"), "first").select(
        "user_id", "slot", F.last("opened", ignorenulls=True).over(in_order).alias("session_start"))
    return tracks.join(starts, ["user_id", "slot"]).groupBy("user_id", "session_start").agg(
        F.max("last").alias("session_end"), F.sum("plays").alias("plays"),
        F.count_distinct("track_id").alias("tracks"), F.sum("skips").alias("skips"))


def listener_retention(df: DataFrame) -> DataFrame:
    """Of the users first heard in each week, how many listened in that and each later week."""
    weeks = (df.where(F.col("user_id").isNotNull() & F.col("listened_at").isNotNull())
             .select("user_id", week_start(F.col("listened_at")).alias("week")).distinct())
    cohorts = weeks.withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    weeks_later = (F.datediff("week", "cohort_week") / 7).cast("int")
    counts = cohorts.groupBy("cohort_week", weeks_later.alias("weeks_later")).agg(F.count(F.lit(1)).alias("listeners"))
    size = F.max(F.when(F.col("weeks_later") == 0, F.col("listeners"))).over(Window.partitionBy("cohort_week"))
    return counts.withColumn("retention", F.col("listeners") / size)


def track_affinity(df: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Ordered pairs of tracks that at least ``min_support`` of all users both listened to.

    Only tracks that reach this share alone can be in such a pair. They number at most
    ``1 / min_support`` times the tracks of an average user, which bounds the pairs of any user.
    """
    shared_dir(df.sparkSession)
    heard = df.where(F.col("user_id").isNotNull()).select("user_id", "track_id").distinct().checkpoint()
    users = heard.select("user_id").distinct().count()
    enough = math.ceil(Decimal(str(min_support)) * users)  # exact, so that a count equal to the share is enough
    popular = (heard.groupBy("track_id").agg(F.count(F.lit(1)).alias("listeners"))
               .where(F.col("listeners") >= enough)).checkpoint()
    chosen = heard.join(popular, "track_id").select("user_id", F.struct("track_id", "listeners").alias("a")).checkpoint()
    pairs = (chosen.join(chosen.withColumnRenamed("a", "b"), "user_id").where(F.col("a.track_id") < F.col("b.track_id"))
             .groupBy("a", "b").agg(F.count(F.lit(1)).alias("both_listeners"))
             .where(F.col("both_listeners") >= enough))
    ways = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    both = F.col("both_listeners").cast("double")
    return pairs.select("both_listeners", ways.alias("way")).select(
        F.col("way.a.track_id").alias("track_id"), F.col("way.b.track_id").alias("other_track_id"), "both_listeners",
        (both / F.col("way.a.listeners")).alias("confidence"),
        (both * users / (F.col("way.a.listeners").cast("double") * F.col("way.b.listeners"))).alias("lift"))


def last_radio_play_before_listen(df: DataFrame) -> DataFrame:
    """``(user_id, track_id, listened_at, radio, last_radio_at)``: each listen with its track's latest earlier radio play.

    Redelivered copies count once. A track's time is cut into days. Within a day, a window sees one row for
    each second at most; each day passes its last radio play on to the next. So a track that is on all the time is
    spread over as many tasks as there are days.
    """
    shared_dir(df.sparkSession)
    played = df.where(F.col("listened_at").isNotNull()).dropDuplicates(LISTEN_COLUMNS).select("user_id", "track_id", "listened_at", "radio")
    on_air = F.max(F.when(_on_radio(), F.col("listened_at"))).alias("on_air")
    moments = played.groupBy("track_id", F.to_date("listened_at").alias("day"), "listened_at").agg(on_air).checkpoint()

    def latest_before(*keys: str, order: str) -> Column:
        earlier = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.last("on_air", ignorenulls=True).over(earlier)

    days = moments.groupBy("track_id", "day").agg(F.max("on_air").alias("on_air")).select(
        "track_id", "day", latest_before("track_id", order="day").alias("carried"))
    within = moments.select("track_id", "day", "listened_at", latest_before("track_id", "day", order="listened_at").alias("same_day"))
    found = within.join(days, ["track_id", "day"]).select("track_id", "listened_at", F.coalesce("same_day", "carried").alias("last_radio_at"))
    # Stored, so that Spark can split the listens of a track in one second.
    return played.join(found.checkpoint(), ["track_id", "listened_at"]).select("user_id", "track_id", "listened_at", "radio", "last_radio_at")


def listening_totals(df: DataFrame, lg_k: int = 14) -> DataFrame:
    """Plays and estimated listeners at every level of day, radio and track: ``(grouped_by, day, radio, track_id, plays, est_listeners)``.

    The log is read once, for the finest level. The seven others add up its plays and merge its sketches of listeners.
    """
    levels = ["day", "radio", "track_id"]
    finest = df.groupBy(F.to_date("listened_at").alias("day"), "radio", "track_id").agg(
        F.count(F.lit(1)).alias("plays"), F.hll_sketch_agg("user_id", lg_k).alias("sketch"))
    chosen = F.explode(F.array(*[F.array(*[F.lit(c) for i, c in enumerate(levels) if n >> i & 1]).cast("array<string>") for n in range(8)]))
    rows = finest.select(chosen.alias("grouped_by"), *levels, "plays", "sketch")
    kept = [F.when(F.array_contains("grouped_by", c), F.col(c)).alias(c) for c in levels]
    return rows.select("grouped_by", *kept, "plays", "sketch").groupBy("grouped_by", *levels).agg(
        F.sum("plays").alias("plays"), F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("est_listeners"))
