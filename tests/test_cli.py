"""The command line runs a report job end to end in its own Spark process."""

from __future__ import annotations

import os
import subprocess
import sys

from tests.helpers import read_text_output, write_files

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_report_from_command_line(scratch):
    src = write_files(os.path.join(scratch, "in"), {"a.txt": "to be or not to be\n"})
    out = os.path.join(scratch, "out")
    env = {**os.environ, "PYTHONPATH": ROOT}
    subprocess.run([sys.executable, "-m", "tallyloom", "--conf", "spark.sql.shuffle.partitions=4",
                    "report", "word_count", src, out],
                   check=True, env=env, cwd=scratch, capture_output=True, timeout=600)
    assert read_text_output(out) == ["be\t2", "not\t1", "or\t1", "to\t2"]


def test_validation_split_job(spark, scratch):
    from tallyloom.plans.reports import patient_validation_split
    # Made-up patient rows; SSNs are in a never-issued range.
    src = write_files(os.path.join(scratch, "in"), {"p.csv": "patient_id,name,dob,phone,email,ssn,gender,disease,weight\n"
                                                             "1,A,1/2/1990,1,a@example.org,999-01-0001,F,flu,60\n"
                                                             "2,B,1990-01-02,1,b@example.org,999-01-0002,M,flu,61\n"})
    out = os.path.join(scratch, "out")
    patient_validation_split(spark, src, out)
    rows = {r.patient_id: (r.status, r.failed) for r in spark.read.parquet(out).collect()}
    assert rows == {"1": ("valid", []), "2": ("quarantine", ["dob"])}


def test_query_from_command_line(data_dir, scratch):
    out = os.path.join(scratch, "out")
    env = {**os.environ, "PYTHONPATH": ROOT}
    subprocess.run([sys.executable, "-m", "tallyloom", "query", "top_tracks", f"{data_dir}/sf0.001", out],
                   check=True, env=env, cwd=scratch, capture_output=True, timeout=600)
    assert any(name.endswith(".parquet") for name in os.listdir(out))
