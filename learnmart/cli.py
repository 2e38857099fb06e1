"""Command line for the scheduled jobs.

    python -m learnmart.cli ingest-logs --source CSV_PATH --tables DIR
    python -m learnmart.cli ingest-departments --source CSV_PATH --tables DIR
    python -m learnmart.cli clean-logs --tables DIR --out DIR
    python -m learnmart.cli latest-exports --tables DIR --out DIR
    python -m learnmart.cli rebuild-performance-mart --tables DIR --warehouse DIR [--run-ts ISO]
    python -m learnmart.cli refresh-performance-mart --tables DIR --warehouse DIR [--run-ts ISO]
    python -m learnmart.cli nightly-student-mart --tables DIR --warehouse DIR [--run-ts ISO]
    python -m learnmart.cli archive-exports --tables DIR --out DIR
    python -m learnmart.cli incremental-student-mart --tables DIR --out DIR --warehouse DIR [--run-ts ISO]
    python -m learnmart.cli student-history --tables DIR --warehouse DIR
    python -m learnmart.cli student-summary --tables DIR --warehouse DIR
    python -m learnmart.cli replay-exports --tables DIR --out DIR
    python -m learnmart.cli skills-inference --tables DIR --out DIR
    python -m learnmart.cli export-ontology --tables DIR --out DIR
    python -m learnmart.cli query NAME --tables DIR [--show N]

``--tables`` is a folder with one Parquet table per name (``user_logs.parquet``, ...). The incremental
mart reads the archive that ``archive-exports`` keeps under ``--out``: run that on each new delivery.
"""

from __future__ import annotations

import argparse
import datetime
import json
import os

from learnmart.jobs import approx, courses, history, logs, marts, models, skills, streams
from learnmart.plans import runs
from learnmart.operators.cleaning import clean_user_logs
from learnmart.plans.ingest import (archive_exports_job, clean_user_logs_job, ingest_departments_job, ingest_user_logs_job,
                                    latest_log_export_job)
from learnmart.sources.files import load_departments_csv, load_user_logs_csv
from learnmart.session import build_session
from learnmart.sources.tables import read_skills_tables, read_table
from learnmart.streaming.exports import replay_feed

QUERY_MODULES = (logs, marts, courses, history, skills, approx, models, streams)


def _query(name: str):
    for mod in QUERY_MODULES:
        fn = getattr(mod, name, None)
        if callable(fn) and getattr(fn, "__module__", "") == mod.__name__:
            return fn
    raise SystemExit(f"unknown query {name}")


def main(argv=None) -> None:
    p = argparse.ArgumentParser(prog="learnmart")
    p.add_argument("command")
    p.add_argument("name", nargs="?")
    p.add_argument("--tables", required=True)
    p.add_argument("--out")
    p.add_argument("--source")
    p.add_argument("--warehouse")
    p.add_argument("--run-ts")
    p.add_argument("--show", type=int, default=20)
    p.add_argument("--master")
    p.add_argument("--profile", default="local", choices=["local", "cluster"])
    a = p.parse_args(argv)
    spark = build_session(master=a.master, profile=a.profile)
    run_ts = datetime.datetime.fromisoformat(a.run_ts) if a.run_ts else None
    if a.command == "ingest-logs":
        print(json.dumps({"loaded": ingest_user_logs_job(load_user_logs_csv(spark, a.source),
                                                         os.path.join(a.tables, "user_logs.parquet"))}))
        return
    if a.command == "ingest-departments":
        print(json.dumps({"loaded": ingest_departments_job(load_departments_csv(spark, a.source),
                                                           os.path.join(a.tables, "departments.parquet"))}))
        return
    raw = read_table(spark, a.tables, "user_logs")
    if a.command == "latest-exports":
        result = latest_log_export_job(clean_user_logs(raw), os.path.join(a.out, "latest_user_logs"))
    elif a.command == "clean-logs":
        result = clean_user_logs_job(spark, raw, os.path.join(a.out, "clean_user_logs"),
                                     os.path.join(a.out, "quarantine"))
    elif a.command == "rebuild-performance-mart":
        result = runs.rebuild_performance_mart_job(spark, raw, read_table(spark, a.tables, "departments"),
                                                   a.warehouse, run_ts)
    elif a.command == "refresh-performance-mart":
        result = runs.refresh_performance_mart_job(spark, raw, read_table(spark, a.tables, "departments"),
                                                   a.warehouse, run_ts)
    elif a.command == "nightly-student-mart":
        result = runs.nightly_student_mart_job(spark, raw, a.warehouse, run_ts)
    elif a.command == "archive-exports":
        result = archive_exports_job(raw, os.path.join(a.out, "exports"))
    elif a.command == "incremental-student-mart":
        result = runs.incremental_student_mart_job(spark, spark.read.parquet(os.path.join(a.out, "exports")), a.warehouse, run_ts)
    elif a.command == "student-history":
        result = runs.student_mart_history_job(spark, raw, a.warehouse)
    elif a.command == "student-summary":
        result = runs.student_summary_job(spark, raw, a.warehouse)
    elif a.command == "replay-exports":
        result = replay_feed(raw, a.out).count()
    elif a.command == "export-ontology":
        result = runs.ontology_export_job(read_skills_tables(spark, a.tables), read_table(spark, a.tables, "graph_edits"),
                                          os.path.join(a.out, "statements"))
    elif a.command == "skills-inference":
        result = runs.competency_inference_job(spark, read_skills_tables(spark, a.tables),
                                               read_table(spark, a.tables, "graph_edits"),
                                               read_table(spark, a.tables, "position_assignments"), a.out)
    elif a.command == "query":
        _query(a.name)(spark, a.tables).show(a.show, truncate=False)
        return
    else:
        raise SystemExit(f"unknown command {a.command}")
    print(json.dumps(result, default=str))


if __name__ == "__main__":
    main()
