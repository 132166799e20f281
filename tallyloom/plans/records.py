"""Queries over salary records, yearly temperature readings and patent records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyloom.operators import patents, salary, temperature
from tallyloom.tables import read_table


def average_salary(spark: SparkSession, folder: str) -> DataFrame:
    """Mean salary per category as stored: ``(category, avg_salary)``."""
    return salary.average_salary(read_table(spark, folder, "salary_records"))


def salary_category_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count, min, max, mean and sample standard deviation of salary per category."""
    return salary.salary_category_stats(read_table(spark, folder, "salary_records"))


def salary_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Salary rows that cannot be used, with the reason."""
    return salary.salary_quarantine(read_table(spark, folder, "salary_records"))


def salary_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Employees recorded with more than one different salary."""
    return salary.salary_conflicts(read_table(spark, folder, "salary_records"))


def average_salary_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Mean salary per normalised category after dropping repeats and unusable rows."""
    return salary.average_salary_clean(read_table(spark, folder, "salary_records"))


def approx_salary_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of salary per category."""
    return salary.approx_salary_quantiles(read_table(spark, folder, "salary_records"))


def max_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """Highest reading per year: ``(year, max_temp)``."""
    return temperature.max_temperature(read_table(spark, folder, "temp_readings"))


def yearly_temperature_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per year: readings, minimum, maximum and mean temperature."""
    return temperature.yearly_temperature_summary(read_table(spark, folder, "temp_readings"))


def subpatent_count(spark: SparkSession, folder: str) -> DataFrame:
    """Sub-patent lines per patent: ``(patent_id, n_subpatents)``."""
    return patents.subpatent_count(read_table(spark, folder, "patent_records"))


def distinct_subpatents(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct sub-patents per patent: ``(patent_id, n_distinct)``."""
    return patents.distinct_subpatents(read_table(spark, folder, "patent_records"))


def top_patents(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` patents with the most sub-patent lines."""
    return patents.top_patents(read_table(spark, folder, "patent_records"), k)


def subpatent_count_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """How many patents have each number of sub-patent lines."""
    return patents.subpatent_count_histogram(read_table(spark, folder, "patent_records"))


def salary_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Salaries far outside the usual range of their category."""
    return salary.salary_outliers(read_table(spark, folder, "salary_records"))


def yearly_temperature_anomaly(spark: SparkSession, folder: str) -> DataFrame:
    """How much warmer or colder each year was than the normal of 1961 to 1990."""
    return temperature.yearly_temperature_anomaly(read_table(spark, folder, "temp_readings"))


# Expected-result SQL (DuckDB dialect) stating what the queries above return.
_TRIM = "regexp_replace({0}, '^\\s+|\\s+$', '', 'g')"

AVERAGE_SALARY_SQL = "SELECT category, avg(salary) AS avg_salary FROM salary_records GROUP BY category"

SALARY_CATEGORY_STATS_SQL = """
SELECT category, count(salary) AS n, min(salary) AS min_salary, max(salary) AS max_salary,
       avg(salary) AS mean_salary, stddev_samp(salary) AS stddev_salary
FROM salary_records GROUP BY category"""

SALARY_QUARANTINE_SQL = f"""
SELECT * FROM (
  SELECT employee_id, name, category, salary,
         CASE WHEN category IS NULL OR {_TRIM.format('category')} = '' THEN 'category'
              WHEN salary IS NULL THEN 'salary_missing'
              WHEN salary < 0 THEN 'salary_negative' END AS reason
  FROM salary_records)
WHERE reason IS NOT NULL"""

SALARY_CONFLICTS_SQL = """
SELECT employee_id, count(*) AS n_rows, count(DISTINCT salary) AS n_salaries,
       min(salary) AS min_salary, max(salary) AS max_salary
FROM salary_records GROUP BY employee_id HAVING count(DISTINCT salary) >= 2"""

AVERAGE_SALARY_CLEAN_SQL = f"""
SELECT lower({_TRIM.format('category')}) AS category, count(DISTINCT employee_id) AS employees,
       avg(salary) AS avg_salary
FROM (SELECT DISTINCT employee_id, name, category, salary FROM salary_records)
WHERE lower({_TRIM.format('category')}) <> '' AND salary >= 0
GROUP BY 1"""

MAX_TEMPERATURE_SQL = f"""
SELECT {_TRIM.format('year')} AS year, max(temp)::INT AS max_temp FROM temp_readings GROUP BY 1"""

YEARLY_TEMPERATURE_SUMMARY_SQL = f"""
SELECT {_TRIM.format('year')} AS year, count(temp) AS readings, min(temp)::INT AS min_temp,
       max(temp)::INT AS max_temp, avg(temp) AS mean_temp
FROM temp_readings GROUP BY 1"""

_PATENTS = f"(SELECT {_TRIM.format('patent_id')} AS patent_id, subpatent_id FROM patent_records)"

SUBPATENT_COUNT_SQL = f"""
SELECT patent_id, count(*) AS n_subpatents FROM {_PATENTS} WHERE patent_id <> '' GROUP BY 1"""

DISTINCT_SUBPATENTS_SQL = f"""
SELECT patent_id, count(DISTINCT subpatent_id) AS n_distinct FROM {_PATENTS} WHERE patent_id <> '' GROUP BY 1"""

TOP_PATENTS_SQL = f"""
SELECT rank::INT AS rank, patent_id, n_subpatents FROM (
  SELECT patent_id, n_subpatents, row_number() OVER (ORDER BY n_subpatents DESC, patent_id) AS rank
  FROM ({SUBPATENT_COUNT_SQL}))
WHERE rank <= 10"""

SUBPATENT_COUNT_HISTOGRAM_SQL = f"""
SELECT n_subpatents, count(*) AS patents FROM ({SUBPATENT_COUNT_SQL}) GROUP BY 1"""

SALARY_OUTLIERS_SQL = f"""
WITH r AS (SELECT employee_id, name, lower({_TRIM.format('category')}) AS category, salary
           FROM (SELECT DISTINCT employee_id, name, category, salary FROM salary_records)
           WHERE lower({_TRIM.format('category')}) <> '' AND salary >= 0 AND NOT lower(salary::VARCHAR) LIKE '%nan'),
q AS (SELECT category, quantile_cont(salary, 0.25) AS q1, quantile_cont(salary, 0.75) AS q3 FROM r GROUP BY 1),
b AS (SELECT category, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high FROM q)
SELECT employee_id, name, category, salary, low, high FROM r JOIN b USING (category) WHERE salary < low OR salary > high"""

YEARLY_TEMPERATURE_ANOMALY_SQL = f"""
WITH y AS (SELECT year::INT AS year, avg(temp) AS mean FROM (SELECT {_TRIM.format('year')} AS year, temp FROM temp_readings)
           WHERE temp IS NOT NULL AND regexp_full_match(year, '[0-9]{{4}}') GROUP BY 1),
a AS (SELECT year, mean - (SELECT avg(mean) FROM y WHERE year BETWEEN 1961 AND 1990) AS anomaly FROM y)
SELECT year, anomaly, (SELECT avg(b.anomaly) FROM a b WHERE b.year BETWEEN a.year - 9 AND a.year) AS running_anomaly FROM a"""
