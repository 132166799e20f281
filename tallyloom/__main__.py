"""Command line: ``python -m tallyloom report JOB INPUT OUTPUT`` or ``query NAME TABLES OUTPUT``.

``report`` runs a text-to-text job of :mod:`tallyloom.plans.reports`; ``query`` runs a
named query over a folder of Parquet tables and writes its result as Parquet.  The AES
report reads its key from the environment variable named by ``--key-env``.
"""

from __future__ import annotations

import argparse
import os

from tallyloom.session import build_session

REPORTS = ("word_count", "word_length", "average_salary", "max_temperature", "subpatent", "track_metric",
           "heavy_callers", "extreme_day", "matrix_sum", "component_count", "shift_mask", "aes_encrypt",
           "call_log_split", "patient_validation_split", "weather_clean_split",
           "weekly_charts", "patient_release_csv")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tallyloom")
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE",
                        help="Spark setting for this run; may be repeated")
    sub = parser.add_subparsers(dest="command", required=True)
    rep = sub.add_parser("report", help="run a text-to-text report job")
    rep.add_argument("job", choices=REPORTS)
    rep.add_argument("input")
    rep.add_argument("output")
    rep.add_argument("--metric", default="plays", help="track_metric: plays, shares, radio_plays, ...")
    rep.add_argument("--quarantine", help="heavy_callers, weather_clean_split: folder for set-aside rows")
    rep.add_argument("--counts", help="patient_release_csv: folder for the numbers of released and withheld rows")
    rep.add_argument("--key-env", help="aes_encrypt: environment variable holding the key")
    qry = sub.add_parser("query", help="run a named query over a folder of tables")
    qry.add_argument("name")
    qry.add_argument("tables")
    qry.add_argument("output")
    args = parser.parse_args(argv)

    conf = {}
    for item in args.conf:
        key, sep, value = item.partition("=")
        if not sep:
            parser.error(f"--conf expects KEY=VALUE, got {item!r}")
        conf[key] = value
    spark = build_session(conf=conf)
    if args.command == "query":
        from tallyloom.catalog import QUERIES
        from tallyloom.plans.patients import KEY_SETTING
        if ("aes" in args.name or "encrypted" in args.name) and not conf.get(KEY_SETTING):
            parser.error(f"{args.name} needs an AES key: --conf {KEY_SETTING}=...")
        QUERIES[args.name][0](spark, args.tables).write.mode("errorifexists").parquet(args.output)
        return
    from tallyloom.plans import reports
    job = getattr(reports, f"{args.job}_report", None) or getattr(reports, args.job)
    if args.job == "track_metric":
        job(spark, args.input, args.output, args.metric)
    elif args.job in ("heavy_callers", "weather_clean_split",
           "weekly_charts", "patient_release_csv"):
        if not args.quarantine:
            parser.error(f"{args.job} needs --quarantine")
        job(spark, args.input, args.output, args.quarantine)
    elif args.job == "aes_encrypt":
        if not args.key_env or args.key_env not in os.environ:
            parser.error("aes_encrypt needs --key-env naming a set environment variable")
        job(spark, args.input, args.output, os.environ[args.key_env])
    else:
        job(spark, args.input, args.output)


if __name__ == "__main__":
    main()
