"""Yearly temperature statistics from readings keyed by a year text."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.text import strip_whitespace


def max_temperature(df: DataFrame, year: str = "year", temp: str = "temp",
                    floor: int | None = None) -> DataFrame:
    """``(year, max_temp)``: the largest non-null reading per trimmed year.

    This is the true maximum, negative for a year of sub-zero readings.  ``floor`` makes
    the maximum start at that value instead, so ``floor=0`` reports 0 for such a year.
    """
    best = F.max(F.col(temp))
    if floor is not None:
        best = F.greatest(best, F.lit(floor))
    return df.groupBy(strip_whitespace(year).alias("year")).agg(best.cast("int").alias("max_temp"))


def yearly_temperature_summary(df: DataFrame, year: str = "year", temp: str = "temp") -> DataFrame:
    """``(year, readings, min_temp, max_temp, mean_temp)`` over the non-null readings."""
    t = F.col(temp)
    return df.groupBy(strip_whitespace(year).alias("year")).agg(
        F.count(t).alias("readings"),
        F.min(t).cast("int").alias("min_temp"),
        F.max(t).cast("int").alias("max_temp"),
        F.avg(t).alias("mean_temp"),
    )


def yearly_temperature_anomaly(df: DataFrame, first: int = 1961, last: int = 1990) -> DataFrame:
    """``(year, anomaly, running_anomaly)``: each year's mean minus the normal, and its ten-year running mean.

    The normal is the mean of the yearly means of ``first`` to ``last``; without any, both are null.
    Only years of four digits count, so the windows see at most 10,000 rows.
    """
    years = (df.select(strip_whitespace("year").alias("year"), "temp")
             .where(F.col("temp").isNotNull() & F.col("year").rlike(r"^[0-9]{4}\z"))
             .groupBy(F.col("year").cast("int").alias("year")).agg(F.avg("temp").alias("mean")))
    normal = F.avg(F.when(F.col("year").between(first, last), F.col("mean"))).over(Window.partitionBy())
    decade = Window.orderBy("year").rangeBetween(-9, 0)
    return (years.select("year", (F.col("mean") - normal).alias("anomaly"))
            .withColumn("running_anomaly", F.avg("anomaly").over(decade)))
