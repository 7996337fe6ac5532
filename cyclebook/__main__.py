"""Command line: run the daily load or one named job.

    python -m cyclebook load --landing DIR --store DIR [--run-ts ISO]
                             [--mark-date yyyyMMdd --mark-ts ISO]
    python -m cyclebook job NAME --landing DIR [--out DIR]

or ``spark-submit --py-files cyclebook.zip cyclebook/__main__.py ...``.  The
session comes from the submitting environment (``getOrCreate``); set
``spark.checkpoint.dir`` to shared storage there.  Instants without a zone
are read as UTC.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from cyclebook.config import RunSettings, as_utc


def _instant(text: str) -> dt.datetime:
    return as_utc(dt.datetime.fromisoformat(text))


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="cyclebook", description=__doc__.split("\n")[0])
    sub = p.add_subparsers(dest="command", required=True)
    load = sub.add_parser("load", help="run one daily statement load into a store")
    load.add_argument("--landing", required=True, help="folder with the feeds and dimensions")
    load.add_argument("--store", required=True, help="folder of the stored outputs")
    load.add_argument("--run-ts", type=_instant,
                      help="read rows landed up to this instant (default: now)")
    load.add_argument("--mark-date", help="explicit mark date (yyyyMMdd) for a backfill")
    load.add_argument("--mark-ts", type=_instant, help="explicit mark instant for a backfill")
    load.add_argument("--env", default="prd")
    job = sub.add_parser("job", help="run one named job and write or show its rows")
    job.add_argument("name")
    job.add_argument("--landing", required=True)
    job.add_argument("--out", help="write the rows as Parquet here instead of showing them")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.getOrCreate()
    if args.command == "load":
        from cyclebook.plans.daily_load import run_daily_load
        from cyclebook.sinks.store import Store
        from cyclebook.session import prepare
        from cyclebook.sources.feeds import load_inputs

        prepare(spark)
        settings = RunSettings(run_ts=args.run_ts or dt.datetime.now(dt.timezone.utc), mark_date=args.mark_date,
                               mark_ts=args.mark_ts, env=args.env)
        result = run_daily_load(spark, load_inputs(spark, args.landing, args.env),
                                Store(spark, args.store), settings)
        print(f"batch {result.batch_id}: {result.staged_invoices} invoices staged, "
              f"{result.summary_rows} summary rows, {result.detail_rows} detail rows "
              f"(keys {result.min_key}..{result.max_key})")
        result.control_rows.show(truncate=False)
        return 0
    from cyclebook.plans import queries
    from cyclebook.streaming import jobs as streaming

    helpers = {"open_inputs", "open_run"}
    job = None if args.name.startswith("_") or args.name in helpers else (
        getattr(queries, args.name, None) or getattr(streaming, args.name, None))
    if not callable(job):
        print(f"unknown job {args.name}", file=sys.stderr)
        return 2
    rows = job(spark, args.landing)
    if args.out:
        rows.write.mode("overwrite").parquet(args.out)
    else:
        rows.show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
