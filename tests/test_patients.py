"""Patient cleaning, validation, shift mask and AES column encryption."""

from __future__ import annotations

import base64
import os

import pytest
from pyspark.sql import functions as F

from tallyloom.functions.mask import shift_mask, shift_unmask
from tallyloom.operators import patients
from tallyloom.plans.reports import aes_encrypt_report, shift_mask_report
from tallyloom.sources.sinks import write_delimited_records
from tallyloom.sources.text import read_header_csv
from tests.helpers import read_text_output, write_files

TEST_KEY = "0123456789abcdef"  # published test key, protects nothing

MASK_VECTORS = [("bbb1", "bwhs"), ("12/10/1950", "1nfsc6jct9"), ("1.23E+09", "1u8uq6ic"), ("diabetes", "d3g2qqwv"),
                ("blood pressure", "b6ufp67u21m9rz"), ("", ""), ("+15550100", "9mbwhxj3o")]
UNMASK_VECTORS = [("bbb1", "bbb1"), ("12/10/1950", "1291091950"), ("1.23E+09", "1923e909"),
                  ("blood pressure", "blood9pressure")]
AES_VECTORS = [("bbb1", "8eljCsF4EyuhD5hOZ4bHJA=="), ("12/10/1950", "KIbYyHtsc2BcQe5VARBewQ=="),
               ("1.23E+09", "4EYo4LRdtyfuHcVvY7YbsA=="), ("diabetes", "/ZHmMpXXBfn+tV3y5faAGw=="),
               ("blood pressure", "e2XOJqiN1amb6SxHPfnxgQ=="), ("", "N3Ii4GGpJMWRzZwn6hY+1A==")]


def values(spark, items):
    return spark.createDataFrame([(v,) for v in items], "v string")


def test_shift_mask_vectors_and_round_trip(spark):
    df = values(spark, [v for v, _ in MASK_VECTORS] + [None, "x" * 200])
    got = df.select("v", shift_mask(F.col("v")).alias("m"), shift_unmask(shift_mask(F.col("v"))).alias("u")).collect()
    masked = {r.v: r.m for r in got}
    for plain, want in MASK_VECTORS:
        assert masked[plain] == want
    assert masked[None] is None and len(masked["x" * 200]) == 200
    unmasked = {r.v: r.u for r in got}
    for plain, want in UNMASK_VECTORS:
        assert unmasked[plain] == want


def test_aes_vectors_round_trip_and_one_line(spark):
    long_value = "y" * 48
    df = spark.createDataFrame([(v,) for v, _ in AES_VECTORS] + [(long_value,), (None,)], "name string")
    enc = patients.aes_encrypt_columns(df, TEST_KEY, cols=["name"])
    got = [r.name for r in enc.collect()]
    assert got[: len(AES_VECTORS)] == [c for _, c in AES_VECTORS]
    assert len(got[-2]) == 88 and "\n" not in got[-2] and got[-1] is None
    back = patients.aes_decrypt_columns(enc, TEST_KEY, cols=["name"]).collect()
    assert [r.name for r in back] == [v for v, _ in AES_VECTORS] + [long_value, None]


def test_aes_key_and_column_errors(spark):
    df = values(spark, ["a"])
    with pytest.raises(ValueError):
        patients.aes_encrypt_columns(df, "short", cols=["v"])
    with pytest.raises(ValueError):
        patients.aes_encrypt_columns(df, TEST_KEY, cols=["missing"])
    with pytest.raises(Exception):
        patients.aes_decrypt_columns(values(spark, ["bm90IGEgY2lwaGVy"]), TEST_KEY, cols=["v"]).collect()


def test_gcm_is_randomised_but_decrypts(spark):
    df = values(spark, ["same", "same"])
    enc = patients.aes_encrypt_columns(df, TEST_KEY, cols=["v"], mode="GCM").collect()
    assert enc[0].v != enc[1].v
    back = patients.aes_decrypt_columns(spark.createDataFrame(enc), TEST_KEY, cols=["v"], mode="GCM").collect()
    assert [r.v for r in back] == ["same", "same"]
    assert len(base64.b64decode(enc[0].v)) == 12 + 4 + 16


# Made-up patient rows; phones and SSNs are in never-issued ranges.
HEADER = "patient_id,name,dob,phone,email,ssn,gender,disease,weight\n"
FILE_A = HEADER + '1,Ann Lee,12/10/1950,1.23E+09,ann@example.org,999-01-0001,F,"flu, seasonal",61\n'
FILE_B = HEADER + "2,,1/2/1990,999000,bad-email,999-01-02,M,diabetes,NA\n" + HEADER + \
         "3,Bo,2/30/1990,999001,bo@example.org,999-01-0003,m,,70.5\n"


def test_header_csv_keeps_values_and_nulls_empty(spark, scratch):
    src = write_files(os.path.join(scratch, "in"), {"a.csv": FILE_A, "b.csv": FILE_B})
    rows = {r.patient_id: r for r in patients.patient_records_clean(read_header_csv(spark, src, patients.PATIENT_COLUMNS)).collect()}
    assert set(rows) == {"1", "2", "3"}
    assert rows["1"].disease == "flu, seasonal" and rows["1"].phone == "1.23E+09"
    assert rows["2"].name is None and rows["3"].disease is None
    failed = {r.patient_id: r.failed for r in patients.patient_field_validation(
        patients.patient_records_clean(read_header_csv(spark, src, patients.PATIENT_COLUMNS))).collect()}
    assert failed == {"2": ["email", "ssn", "weight"], "3": ["dob"]}


def test_export_jobs_write_headerless_records(spark, scratch):
    src = write_files(os.path.join(scratch, "in"), {"a.csv": FILE_A})
    out = os.path.join(scratch, "masked")
    shift_mask_report(spark, src, out)
    (line,) = read_text_output(out)
    assert line.startswith("1,") and ",F," in line and "1nfsc6jct9" in line
    out = os.path.join(scratch, "encrypted")
    aes_encrypt_report(spark, src, out, TEST_KEY)
    (line,) = read_text_output(out)
    assert "KIbYyHtsc2BcQe5VARBewQ==" in line and line.endswith(",61")


def test_encrypted_counts_equal_clear_counts(spark, data_dir):
    from tallyloom.plans.patients import encrypted_disease_counts, patient_records_clean
    folder = f"{data_dir}/odd"
    encrypted = sorted(r.patients for r in encrypted_disease_counts(spark, folder).collect())
    clear = sorted(r[1] for r in patient_records_clean(spark, folder).groupBy("disease").count().collect())
    assert encrypted == clear


def test_standard_quoting_survives_reading_and_export(spark, scratch):
    # Made-up rows: a doubled quote, and a quoted value that ends in a backslash.
    body = HEADER + '1,"Smith, ""Bob""",1/2/1990,1,a@example.org,999-01-0001,M,"flu\\",61\n'
    src = write_files(os.path.join(scratch, "in"), {"a.csv": body})
    (row,) = read_header_csv(spark, src, patients.PATIENT_COLUMNS).collect()
    assert (row.name, row.disease, row.weight) == ('Smith, "Bob"', "flu\\", "61")
    write_delimited_records(spark.createDataFrame([row]), os.path.join(scratch, "out"), header=True)
    assert read_header_csv(spark, os.path.join(scratch, "out"), patients.PATIENT_COLUMNS).collect() == [row]


def test_deterministic_encryption_takes_only_short_keys(spark):
    with pytest.raises(ValueError):
        patients.aes_encrypt_columns(values(spark, ["x"]), b"k" * 24, cols=["v"])


def test_release_withholds_small_groups_and_notes(spark):
    # Made-up patients.
    rows = [(f"p{i}", "N", "1/2/1980" if i % 2 else "1980-12-31", None, None, None, " f", "Flu; seen with Ann", "7.2E+1") for i in range(5)]
    rows += [("q", "N", "2/30/1980", None, None, None, "x", ";", "-4"), rows[0]]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in patients.PATIENT_COLUMNS))
    assert [tuple(r) for r in patients.patient_release(df).collect()] == [(1980, "F", 70, "flu")] * 5
    assert [tuple(r) for r in patients.patient_release_report(df).collect()] == [(5, 1)]
    assert [tuple(r) for r in patients.patient_release(df, k=1).where("gender is null").collect()] == [(None, None, None, None)]


def test_identities_link_patients_through_others(spark):
    # Made-up patients; the last two share only values that are badly formatted.
    rows = [("b", "123-45-6789", None, None), ("c", "123-45-6789", " Me@X.org", None), ("a", None, "me@x.org ", "(555) 123-4567"),
            ("d", None, None, "5551234567"), ("e", "9.99E+11", "a@b@c", "123"), ("f", "9.99E+11", "a@b@c", "123")]
    df = spark.createDataFrame(rows, "patient_id string, ssn string, email string, phone string")
    assert dict(patients.patient_identity_groups(df).collect()) == {"a": "a", "b": "a", "c": "a", "d": "a", "e": "e", "f": "f"}
