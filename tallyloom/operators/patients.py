"""Patient records: cleaning, validation and column de-identification.

All nine columns are text and stay text; nothing is inferred (a phone like ``9.99E+11``
must not become a number).  Protection is a projection over the chosen columns, so every
job here is a single scan with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.crypto import decrypt_text, encrypt_text, key_bytes
from tallyloom.functions.text import is_header_row, strip_whitespace
from tallyloom.functions.mask import DEFAULT_SHIFT_KEY, shift_mask, shift_unmask
from tallyloom.operators.graph import connected_components
from tallyloom.session import shared_dir

PATIENT_COLUMNS = ("patient_id", "name", "dob", "phone", "email", "ssn", "gender", "disease", "weight")
# The identifying columns that the export jobs protect; id, gender and weight pass through.
PROTECTED_COLUMNS = ("name", "dob", "phone", "email", "ssn", "disease")


def _check_columns(df: DataFrame, cols: Sequence[str]) -> None:
    unknown = [c for c in cols if c not in df.columns]
    if unknown:
        raise ValueError(f"unknown columns: {unknown}")


def drop_header_rows(df: DataFrame) -> DataFrame:
    """Drop rows in which every field equals its own column name (headers of joined files)."""
    return df.where(~is_header_row(df.columns))


def patient_records_clean(df: DataFrame) -> DataFrame:
    """Header rows dropped and empty strings turned into nulls; values otherwise untouched."""
    return drop_header_rows(df).select(
        *[F.when(F.col(c) != "", F.col(c)).alias(c) for c in df.columns])


def protect_columns(df: DataFrame, cols: Sequence[str], fn) -> DataFrame:
    """Apply the column function ``fn`` to ``cols``, keeping the schema and column order."""
    _check_columns(df, cols)
    return df.withColumns({c: fn(F.col(c)) for c in cols})


def shift_mask_columns(df: DataFrame, cols: Sequence[str] = PROTECTED_COLUMNS,
                       key: int = DEFAULT_SHIFT_KEY) -> DataFrame:
    """Obfuscate ``cols`` with the positional shift mask (see :mod:`tallyloom.functions.mask`)."""
    return protect_columns(df, cols, lambda c: shift_mask(c, key))


def shift_unmask_columns(df: DataFrame, cols: Sequence[str] = PROTECTED_COLUMNS,
                         key: int = DEFAULT_SHIFT_KEY) -> DataFrame:
    """Reverse :func:`shift_mask_columns` as far as the mask allows."""
    return protect_columns(df, cols, lambda c: shift_unmask(c, key))


def aes_encrypt_columns(df: DataFrame, key: bytes | str, cols: Sequence[str] = PROTECTED_COLUMNS,
                        mode: str = "ECB") -> DataFrame:
    """Replace ``cols`` by Base64 AES ciphertexts; ECB keeps equal values equal."""
    raw = key_bytes(key, mode.upper())
    return protect_columns(df, cols, lambda c: encrypt_text(c, raw, mode))


def aes_decrypt_columns(df: DataFrame, key: bytes | str, cols: Sequence[str] = PROTECTED_COLUMNS,
                        mode: str = "ECB") -> DataFrame:
    """Reverse :func:`aes_encrypt_columns`; a value that does not decrypt raises."""
    raw = key_bytes(key, mode.upper())
    return protect_columns(df, cols, lambda c: decrypt_text(c, raw, mode))


def disease_counts(df: DataFrame, disease: str = "disease") -> DataFrame:
    """``(disease, patients)``: rows per disease value, null being one group."""
    return df.groupBy(disease).agg(F.count(F.lit(1)).alias("patients"))


# Field rules used by :func:`patient_field_validation`.
DOB_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
EMAIL_PATTERN = r"^[^@]+@[^@]+\z"
SSN_PATTERN = r"^[0-9]{3}-[0-9]{2}-[0-9]{4}\z"
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def field_failures(df: DataFrame) -> DataFrame:
    """Adds ``failed``: names of failing fields, in the order dob, email, ssn, weight."""
    dob, email, ssn, weight = (F.col(c) for c in ("dob", "email", "ssn", "weight"))
    dob_ok = dob.rlike(DOB_PATTERN) & F.try_to_date(dob, "M/d/yyyy").isNotNull()
    weight_ok = weight.rlike(NUMBER_PATTERN) & (weight.try_cast("double") > 0)
    checks = [("dob", dob_ok), ("email", email.rlike(EMAIL_PATTERN)),
              ("ssn", ssn.rlike(SSN_PATTERN)), ("weight", weight_ok)]
    failed = F.array_compact(F.array(*[F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)) for name, ok in checks]))
    return df.withColumn("failed", failed)


def patient_field_validation(df: DataFrame) -> DataFrame:
    """``(patient_id, failed)`` for rows with at least one failing field."""
    return field_failures(df).where(F.size("failed") > 0).select("patient_id", "failed")


RELEASE_GROUP = ["birth_year", "gender", "weight_band"]


def _coarse_attributes(df: DataFrame) -> DataFrame:
    """Each distinct cleaned row as ``patient_id``, birth year, gender, weight band and disease; see :func:`patient_release`."""
    dob, gender, weight, disease = (strip_whitespace(c) for c in ("dob", "gender", "weight", "disease"))
    born = F.coalesce(F.when(dob.rlike(DOB_PATTERN), F.try_to_date(dob, "M/d/yyyy")),
                      F.when(dob.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"), F.try_to_date(dob, "yyyy-M-d")))
    number = F.when(weight.rlike(NUMBER_PATTERN), weight.try_cast("double"))
    band = F.when(number > 0, (F.floor(F.least(number, F.lit(200.0)) / 10) * 10).cast("int"))
    named = F.lower(strip_whitespace(F.substring_index(disease, ";", 1)))
    return df.dropDuplicates(list(PATIENT_COLUMNS)).select(
        "patient_id", F.year(born).alias("birth_year"), F.when(F.upper(gender).isin("M", "F"), F.upper(gender)).alias("gender"),
        band.alias("weight_band"), F.when(named != "", named).alias("disease"))


def _released(df: DataFrame, k: int) -> DataFrame:
    """The coarse rows with ``kept``: whether ``k`` or more patients share their release group."""
    rows = _coarse_attributes(df)
    sizes = (rows.groupBy(*[F.col(c).alias(f"group_{c}") for c in RELEASE_GROUP])
             .agg((F.count_distinct("patient_id") >= k).alias("kept")))
    same = [F.col(c).eqNullSafe(F.col(f"group_{c}")) for c in RELEASE_GROUP]
    return rows.join(sizes, same).select(*RELEASE_GROUP, "disease", "kept")


def patient_release(df: DataFrame, k: int = 5) -> DataFrame:
    """Cleaned patient rows made fit to share: ``(birth_year, gender, weight_band, disease)``.

    Weights fall into bands of 10, those above 200 into one. Notes after a ``;`` in the disease
    may name people and go. Rows whose first three values fewer than ``k`` patients share are
    withheld; :func:`patient_release_report` counts them.
    """
    return _released(df, k).where("kept").drop("kept")


def patient_release_report(df: DataFrame, k: int = 5) -> DataFrame:
    """One row ``(released, withheld)``: how many rows :func:`patient_release` gives out and keeps back."""
    return _released(df, k).agg(F.count(F.when(F.col("kept"), 1)).alias("released"),
                                F.count(F.when(~F.col("kept"), 1)).alias("withheld"))


def _identities(ssn: Column, email: Column, phone: Column) -> Column:
    """The well-formed identifying values of a row, each marked with its kind."""
    address = F.lower(strip_whitespace(email))
    digits = F.regexp_replace(phone, "[^0-9]", "")
    return F.array_compact(F.array(
        F.when(ssn.rlike(SSN_PATTERN), F.concat(F.lit("ssn "), ssn)),
        F.when(address.rlike(EMAIL_PATTERN), F.concat(F.lit("email "), address)),
        F.when(phone.rlike(r"^[0-9 +()-]+\z") & (F.length(digits) >= 7), F.concat(F.lit("phone "), digits))))


def patient_identity_groups(df: DataFrame) -> DataFrame:
    """``(patient_id, person_id)``: patients that share an ssn, email or phone, directly or through others.

    A person's id is their smallest patient id. Badly formed values link nobody. Every patient is
    linked to the smallest id with the same value, so a value that many share costs one link each.
    """
    shared_dir(df.sparkSession)
    patients = df.where(F.col("patient_id").isNotNull())
    values = patients.select("patient_id", F.explode(_identities(F.col("ssn"), F.col("email"), F.col("phone"))).alias("value")).distinct()
    smallest = values.groupBy("value").agg(F.min("patient_id").alias("smallest")).checkpoint()
    links = values.join(smallest, "value").select("patient_id", "smallest")
    alone = patients.select("patient_id", F.col("patient_id").alias("smallest"))
    people = connected_components(links.unionByName(alone), "patient_id", "smallest")
    return people.select(F.col("vertex").alias("patient_id"), F.col("component").alias("person_id"))
