"""Salary statistics per employee category.

Categories are compared exactly as stored (case and spaces count, null is one group)
except in :func:`average_salary_clean`, which normalises them first.  Means are true
means: ``avg`` carries a sum and a count through the shuffle, so the answer does not
depend on how the input is split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.text import strip_whitespace


def average_salary(df: DataFrame, category: str = "category", salary: str = "salary") -> DataFrame:
    """``(category, avg_salary)``: mean of the non-null salaries of each category."""
    return df.groupBy(F.col(category).alias("category")).agg(
        F.avg(F.col(salary).cast("double")).alias("avg_salary"))


def salary_category_stats(df: DataFrame, category: str = "category", salary: str = "salary") -> DataFrame:
    """Count, minimum, maximum, mean and sample standard deviation of salary per category."""
    s = F.col(salary).cast("double")
    return df.groupBy(F.col(category).alias("category")).agg(
        F.count(s).alias("n"),
        F.min(s).alias("min_salary"),
        F.max(s).alias("max_salary"),
        F.avg(s).alias("mean_salary"),
        F.stddev_samp(s).alias("stddev_salary"),
    )


def salary_quarantine(df: DataFrame) -> DataFrame:
    """Rows that cannot be used, unchanged, with the first reason that applies.

    Reasons in order: ``category`` (null or blank), ``salary_missing``, ``salary_negative``.
    """
    reason = (F.when(F.col("category").isNull() | (strip_whitespace("category") == ""), "category")
              .when(F.col("salary").isNull(), "salary_missing")
              .when(F.col("salary") < 0, "salary_negative"))
    return (df.select("employee_id", "name", "category", "salary", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def salary_conflicts(df: DataFrame) -> DataFrame:
    """Employees recorded with at least two different non-null salaries."""
    return (df.groupBy("employee_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("salary").alias("n_salaries"),
        F.min("salary").alias("min_salary"),
        F.max("salary").alias("max_salary"),
    ).where(F.col("n_salaries") >= 2))


def normalised_category(category: str = "category"):
    """Category trimmed of surrounding white space and lower-cased."""
    return F.lower(strip_whitespace(category))


def usable_salaries(df: DataFrame) -> DataFrame:
    """Rows with a category and a salary of 0 or more, exact repeats once; adds ``norm``, the normalised category."""
    return (df.dropDuplicates(["employee_id", "name", "category", "salary"])
            .withColumn("norm", normalised_category())
            .where((F.col("norm") != "") & F.col("salary").isNotNull() & (F.col("salary") >= 0)))


def average_salary_clean(df: DataFrame) -> DataFrame:
    """``(category, employees, avg_salary)`` over usable rows, exact repeats counted once."""
    return usable_salaries(df).groupBy(F.col("norm").alias("category")).agg(
        F.count_distinct("employee_id").alias("employees"),
        F.avg("salary").alias("avg_salary"),
    )


def approx_salary_quantiles(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of salary per category.

    Each value is a salary that occurs in its group, within ``1 / accuracy`` of the
    requested rank; the sketch per group has a bounded size, whatever the group holds.
    """
    q = F.percentile_approx(F.col("salary"), [0.5, 0.9, 0.99], accuracy)
    return (df.where(F.col("salary").isNotNull())
            .groupBy("category").agg(q.alias("q"))
            .select("category", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def salary_outliers(df: DataFrame, spread: float = 1.5) -> DataFrame:
    """Usable rows whose salary lies more than ``spread`` quartile distances outside their category's quartiles.

    Quartiles are exact, interpolated between neighbours. They come from running counts over the
    distinct salaries of a category, which Spark can spill, not from a list held in memory.
    """
    rows = usable_salaries(df).where(~F.isnan("salary")).select("employee_id", "name", F.col("norm").alias("category"), "salary")
    counts = rows.groupBy("category", "salary").agg(F.count(F.lit(1)).alias("n"))
    placed = (counts.withColumn("up_to", F.sum("n").over(Window.partitionBy("category").orderBy("salary")))
              .join(rows.groupBy("category").agg((F.count(F.lit(1)) - 1).alias("last")), "category"))

    def quartile(share: float) -> Column:
        at = F.col("last") * share
        below, above = (F.min(F.when(F.col("up_to") > place, F.col("salary"))) for place in (F.floor(at), F.ceil(at)))
        return below + (above - below) * F.max(at - F.floor(at))

    quartiles = placed.groupBy("category").agg(quartile(0.25).alias("q1"), quartile(0.75).alias("q3"))
    margin = spread * (F.col("q3") - F.col("q1"))
    limits = quartiles.select("category", (F.col("q1") - margin).alias("low"), (F.col("q3") + margin).alias("high"))
    return (rows.join(limits, "category").where((F.col("salary") < F.col("low")) | (F.col("salary") > F.col("high")))
            .select("employee_id", "name", "category", "salary", "low", "high"))
