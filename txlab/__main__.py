"""Command-line entry point: ``python -m txlab <job> [options]``.

Jobs:

* ``profile-lines --input RAW``                 print the raw line profile
* ``clean-lines --input RAW --output OUT``      clean raw lines to Parquet
* ``clean-transactions --input RAW --output OUT [--quarantine Q]``
* ``hourly-sum --input CSV_FOLDER --output OUT``
* ``materialize --history PATH --online ROOT --end TIME [--start TIME]``
  write the next online-table version (merging into the last one when
  ``--start`` is given)
* ``features --spine PATH --history PATH [--pushes PATH] --service NAME --output OUT``
  historical retrieval of a feature service
* ``retrain --input CSV --output MODEL --runs RUNS [--model-type rf|lr]
  [--experiment-name NAME] [--auto-register] [--run-name NAME]``

Paths may use any Hadoop filesystem scheme; credentials come from the
session's Hadoop settings, never from flags.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="python -m txlab")
    sub = p.add_subparsers(dest="job", required=True)
    a = sub.add_parser("profile-lines")
    a.add_argument("--input", required=True)
    a = sub.add_parser("clean-lines")
    a.add_argument("--input", required=True)
    a.add_argument("--output", required=True)
    a = sub.add_parser("clean-transactions")
    a.add_argument("--input", required=True)
    a.add_argument("--output", required=True)
    a.add_argument("--quarantine")
    a = sub.add_parser("hourly-sum")
    a.add_argument("--input", required=True)
    a.add_argument("--output", required=True)
    a = sub.add_parser("materialize")
    a.add_argument("--history", required=True, help="Parquet feature history")
    a.add_argument("--online", required=True, help="root folder of the online table")
    a.add_argument("--end", required=True, help="ISO time, UTC unless it carries an offset")
    a.add_argument("--start", help="ISO time of the previous materialization")
    a = sub.add_parser("features")
    a.add_argument("--spine", required=True)
    a.add_argument("--history", required=True)
    a.add_argument("--pushes", help="pushed events, for the fresh view")
    a.add_argument("--service", required=True)
    a.add_argument("--output", required=True)
    a.add_argument("--full-feature-names", action="store_true")
    a = sub.add_parser("retrain")
    a.add_argument("--input", required=True, help="labelled CSV with a header")
    a.add_argument("--output", required=True, help="where the model is saved")
    a.add_argument("--runs", required=True, help="Parquet runs table to append to")
    a.add_argument("--model-type", default="rf", choices=["rf", "lr"])
    a.add_argument("--experiment-name", default="fraud_detection")
    a.add_argument("--auto-register", action="store_true")
    a.add_argument("--registry", help="model registry folder (default: the runs table's path with -registry)")
    a.add_argument("--run-name")
    return p


def _instant(text: str):
    from datetime import datetime, timezone

    t = datetime.fromisoformat(text)
    return t if t.tzinfo else t.replace(tzinfo=timezone.utc)


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"txlab-{args.job}").getOrCreate()
    if args.job == "profile-lines":
        from txlab.plans.lines import profile_folder

        profile_folder(spark, args.input).show(truncate=False)
    elif args.job == "clean-lines":
        from txlab.plans.lines import clean_lines_from_folder

        print(clean_lines_from_folder(spark, args.input, args.output))
    elif args.job == "clean-transactions":
        from txlab.plans.transactions import clean_transactions_from_folder

        clean_transactions_from_folder(spark, args.input, args.output, args.quarantine).show()
    elif args.job == "hourly-sum":
        from txlab.plans.hourly import sum_job

        sum_job(spark, args.input, args.output)
    elif args.job == "materialize":
        from txlab.plans.features import materialize
        from txlab.plans.online_table import merge_online

        history = spark.read.parquet(args.history)
        start = _instant(args.start) if args.start else None
        merge_online(materialize(history, _instant(args.end), start), args.online)
    elif args.job == "features":
        from txlab.plans.retrieval import feature_service

        history = spark.read.parquet(args.history)
        sources = {"driver_stats": history, "driver_stats_fresh": history}
        if args.pushes:
            sources["driver_stats_fresh"] = history.unionByName(spark.read.parquet(args.pushes))
        served = feature_service(
            spark.read.parquet(args.spine), args.service, sources, full_feature_names=args.full_feature_names
        )
        served.write.mode("overwrite").parquet(args.output)
    elif args.job == "retrain":
        from txlab.plans import training
        from txlab.sources.files import read_inferred_csv

        registry = args.registry or f"{args.runs.rstrip('/')}-registry"
        training.retrain(
            read_inferred_csv(spark, args.input),
            args.experiment_name,
            model_path=args.output,
            runs_path=args.runs,
            run_name=args.run_name,
            registry=registry if args.auto_register else None,
            model_type=args.model_type,
        ).show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
