"""Queries over patient records (``patient_records``): cleaning, validation, protection.

The AES jobs take their key from the session setting ``spark.tallyloom.aesSecretKey`` when it
is set.  Otherwise they use :data:`DEMONSTRATION_KEY`, a published key meant only for
demonstrations and tests; anything encrypted with it is not protected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyloom.operators import patients as ops
from tallyloom.tables import read_table, spread_if_set

# Published 16-byte AES key used when no key is configured; never protect real data with it.
DEMONSTRATION_KEY = b"0123456789abcdef"
KEY_SETTING = "spark.tallyloom.aesSecretKey"


def session_key(spark: SparkSession) -> bytes:
    """The AES key configured for the session, or the demonstration key."""
    configured = spark.conf.get(KEY_SETTING, None)
    return configured.encode("utf-8") if configured else DEMONSTRATION_KEY


def patient_records_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Patient rows without header lines, empty fields as null."""
    return ops.patient_records_clean(spread_if_set(read_table(spark, folder, "patient_records")))


def shift_mask_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned patient rows with the six identifying columns shift-masked."""
    return ops.shift_mask_columns(patient_records_clean(spark, folder))


def shift_unmask_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Shift-masked patient rows unmasked again, as far as the mask allows."""
    return ops.shift_unmask_columns(shift_mask_patients(spark, folder))


def aes_encrypt_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned patient rows with the six identifying columns AES-ECB encrypted."""
    return ops.aes_encrypt_columns(patient_records_clean(spark, folder), session_key(spark))


def aes_decrypt_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Encrypted patient rows decrypted back to clear text."""
    return ops.aes_decrypt_columns(aes_encrypt_patients(spark, folder), session_key(spark))


def encrypted_disease_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Patients per encrypted disease value."""
    return ops.disease_counts(aes_encrypt_patients(spark, folder))


def aes_gcm_encrypt_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned patient rows with the six identifying columns AES-GCM encrypted (randomised)."""
    return ops.aes_encrypt_columns(patient_records_clean(spark, folder), session_key(spark), mode="GCM")


def patient_field_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned rows whose dob, email, ssn or weight is missing or malformed."""
    return ops.patient_field_validation(patient_records_clean(spark, folder))


def patient_release(spark: SparkSession, folder: str) -> DataFrame:
    """Patient rows without identifiers, coarse enough that no combination singles out a few patients."""
    return ops.patient_release(patient_records_clean(spark, folder))


def patient_release_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many patient rows the release gives out and withholds."""
    return ops.patient_release_report(patient_records_clean(spark, folder))


def patient_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each patient id with the one id of the person behind it."""
    return ops.patient_identity_groups(patient_records_clean(spark, folder))


# Expected-result SQL (DuckDB dialect) stating what the queries above return.  The AES queries
# have none: DuckDB has no AES function, so they are checked by fixed vectors and round trips.
_FIELDS = ("patient_id", "name", "dob", "phone", "email", "ssn", "gender", "disease", "weight")
_HEADER = " AND ".join(f"{c} = '{c}'" for c in _FIELDS)

PATIENT_RECORDS_CLEAN_SQL = (
    "SELECT " + ", ".join(f"nullif({c}, '') AS {c}" for c in _FIELDS)
    + f" FROM patient_records WHERE NOT coalesce({_HEADER}, false)")

_SHIFT = ("CASE WHEN {c} IS NULL THEN NULL ELSE array_to_string([substr(a, ((((instr(a, substr(lower({c}), i + 1, 1)) - 1"
          " {sign} 21 * i) % 36) + 36) % 36 + 1)::INT, 1) FOR i IN range(length(lower({c})))], '') END AS {c}")
_PROTECTED = ("name", "dob", "phone", "email", "ssn", "disease")


def _shift_select(sign: str, source: str) -> str:
    cols = [(_SHIFT.format(c=c, sign=sign) if c in _PROTECTED else c) for c in _FIELDS]
    return f"SELECT {', '.join(cols)} FROM (SELECT *, 'abcdefghijklmnopqrstuvwxyz0123456789' AS a FROM ({source}))"


SHIFT_MASK_PATIENTS_SQL = _shift_select("+", PATIENT_RECORDS_CLEAN_SQL)

SHIFT_UNMASK_PATIENTS_SQL = (
    "SELECT " + ", ".join(
        (f"regexp_replace(lower({c}), '[^a-z0-9]', '9', 'g') AS {c}" if c in _PROTECTED else c) for c in _FIELDS)
    + f" FROM ({PATIENT_RECORDS_CLEAN_SQL})")

AES_DECRYPT_PATIENTS_SQL = PATIENT_RECORDS_CLEAN_SQL

_NUMBER = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'"

PATIENT_FIELD_VALIDATION_SQL = f"""
SELECT patient_id, list_filter([
    CASE WHEN NOT coalesce(regexp_full_match(dob, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
                           AND try_strptime(dob, '%m/%d/%Y') IS NOT NULL, false) THEN 'dob' END,
    CASE WHEN NOT coalesce(regexp_full_match(email, '[^@]+@[^@]+'), false) THEN 'email' END,
    CASE WHEN NOT coalesce(regexp_full_match(ssn, '[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}}'), false) THEN 'ssn' END,
    CASE WHEN NOT coalesce(regexp_full_match(weight, {_NUMBER})
                           AND try_cast(weight AS DOUBLE) > 0, false) THEN 'weight' END], lambda x: x IS NOT NULL) AS failed
FROM ({PATIENT_RECORDS_CLEAN_SQL})
WHERE len(list_filter([
    NOT coalesce(regexp_full_match(dob, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') AND try_strptime(dob, '%m/%d/%Y') IS NOT NULL, false),
    NOT coalesce(regexp_full_match(email, '[^@]+@[^@]+'), false),
    NOT coalesce(regexp_full_match(ssn, '[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}}'), false),
    NOT coalesce(regexp_full_match(weight, {_NUMBER}) AND try_cast(weight AS DOUBLE) > 0, false)
  ], lambda x: x)) > 0"""

_STRIP = r"regexp_replace({0}, '^\s+|\s+$', '', 'g')"

_COARSE = f"""
(SELECT patient_id, year(CASE WHEN regexp_full_match(dob, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN try_strptime(dob, '%m/%d/%Y')
                    WHEN regexp_full_match(dob, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN try_strptime(dob, '%Y-%m-%d') END)::INT AS birth_year,
        CASE WHEN upper(gender) IN ('M', 'F') THEN upper(gender) END AS gender,
        CASE WHEN regexp_full_match(weight, {_NUMBER}) AND try_cast(weight AS DOUBLE) > 0
             THEN (floor(least(try_cast(weight AS DOUBLE), 200) / 10) * 10)::INT END AS weight_band,
        nullif(lower({_STRIP.format("split_part(disease, ';', 1)")}), '') AS disease
 FROM (SELECT patient_id, {', '.join(f'{_STRIP.format(c)} AS {c}' for c in ('dob', 'gender', 'weight', 'disease'))}
       FROM (SELECT DISTINCT * FROM ({PATIENT_RECORDS_CLEAN_SQL}))))"""

_SIZED = f"""
(SELECT *, (SELECT count(DISTINCT patient_id) FROM c b WHERE b.birth_year IS NOT DISTINCT FROM a.birth_year
            AND b.gender IS NOT DISTINCT FROM a.gender AND b.weight_band IS NOT DISTINCT FROM a.weight_band) AS patients FROM c a)"""

PATIENT_RELEASE_SQL = f"""
WITH c AS MATERIALIZED {_COARSE} SELECT birth_year, gender, weight_band, disease FROM {_SIZED} WHERE patients >= 5"""

PATIENT_RELEASE_REPORT_SQL = f"""
WITH c AS MATERIALIZED {_COARSE}
SELECT count(*) FILTER (WHERE patients >= 5) AS released, count(*) FILTER (WHERE patients < 5) AS withheld FROM {_SIZED}"""

PATIENT_IDENTITY_GROUPS_SQL = f"""
WITH RECURSIVE p AS MATERIALIZED (SELECT * FROM ({PATIENT_RECORDS_CLEAN_SQL}) WHERE patient_id IS NOT NULL),
v AS MATERIALIZED (
  SELECT patient_id, 's' || ssn AS value FROM p WHERE regexp_full_match(ssn, '[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}}')
  UNION SELECT patient_id, 'e' || lower({_STRIP.format('email')}) FROM p
        WHERE regexp_full_match({_STRIP.format('email')}, '(?s)[^@]+@[^@]+')
  UNION SELECT patient_id, 'p' || regexp_replace(phone, '[^0-9]', '', 'g') FROM p
        WHERE regexp_full_match(phone, '[0-9 +()-]+') AND length(regexp_replace(phone, '[^0-9]', '', 'g')) >= 7),
e AS MATERIALIZED (SELECT DISTINCT a.patient_id AS a, b.patient_id AS b FROM v a JOIN v b USING (value)
                   UNION SELECT patient_id, patient_id FROM p),
r(patient_id, seed) AS (SELECT a, a FROM e UNION SELECT e.b, r.seed FROM r JOIN e ON e.a = r.patient_id)
SELECT patient_id, min(seed) AS person_id FROM r GROUP BY 1"""
