"""Command line for the lake's jobs: ``python -m brewlake <job> [options]`` or via spark-submit.

Each job runs on a session built here (master and settings come from
spark-submit or the environment) and prints a one-line JSON summary.
"""

from __future__ import annotations

import argparse
import json
import logging
import sys

from pyspark.sql import SparkSession

from brewlake.plans import medallion
from brewlake.sources.pages import HttpPages


def _session(app: str) -> SparkSession:
    return SparkSession.builder.appName(f"brewlake {app}").getOrCreate()


def _ingest(args) -> dict:
    spark = _session("ingest")
    pages = spark.read.parquet(args.pages)
    result = medallion.ingest_to_bronze(spark, pages, args.bronze)
    counts = {r["outcome"]: r["n"] for r in result.outcomes.groupBy("outcome").count().withColumnRenamed("count", "n").collect()}
    return {"runs": counts, "bronze": args.bronze}


def _silver(args) -> dict:
    spark = _session("bronze-to-silver")
    result = medallion.bronze_files_to_silver(spark, args.bronze, args.silver)
    return {"bronze_rows": result.bronze_rows, "silver": result.path}


def _gold(args) -> dict:
    spark = _session("silver-to-gold")
    stored = medallion.silver_to_gold(spark, args.silver, args.gold, args.date)
    return {"groups": stored.count(), "gold": args.gold}


def _extract_to_bronze(args) -> dict:
    spark = _session("extract-to-bronze")
    source = HttpPages(url=args.url, per_page=args.per_page, concurrency=args.concurrency)
    return {"records": medallion.extract_to_bronze(spark, source, args.bronze, wave_size=args.wave_size), "bronze": args.bronze}


def _extract(args) -> dict:
    spark = _session("extract")
    source = HttpPages(url=args.url, per_page=args.per_page, concurrency=args.concurrency)
    stored = medallion.extract_to_gold(spark, source, args.lake, args.date, wave_size=args.wave_size)
    return {"groups": stored.count(), "lake": args.lake}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="brewlake", description=__doc__.splitlines()[0])
    jobs = parser.add_subparsers(dest="job", required=True)

    p = jobs.add_parser("ingest", help="captured API pages (Parquet) to bronze, per run")
    p.add_argument("--pages", required=True)
    p.add_argument("--bronze", required=True)
    p.set_defaults(run=_ingest)

    p = jobs.add_parser("bronze-to-silver", help="JSON-lines bronze files to the silver layer")
    p.add_argument("--bronze", required=True)
    p.add_argument("--silver", required=True)
    p.set_defaults(run=_silver)

    p = jobs.add_parser("silver-to-gold", help="silver counts to one date's gold snapshot")
    p.add_argument("--silver", required=True)
    p.add_argument("--gold", required=True)
    p.add_argument("--date", help="YYYY-MM-DD; today if left out")
    p.set_defaults(run=_gold)

    listing = argparse.ArgumentParser(add_help=False)
    listing.add_argument("--url", required=True, help="format string with {page} and {per_page}")
    listing.add_argument("--per-page", type=int, default=50)
    listing.add_argument("--concurrency", type=int, default=4)
    listing.add_argument("--wave-size", type=int, default=64)

    p = jobs.add_parser("extract-to-bronze", parents=[listing], help="a paged HTTP listing to bronze")
    p.add_argument("--bronze", required=True)
    p.set_defaults(run=_extract_to_bronze)

    p = jobs.add_parser("extract", parents=[listing], help="a paged HTTP listing through bronze and silver to gold")
    p.add_argument("--lake", required=True)
    p.add_argument("--date")
    p.set_defaults(run=_extract)

    args = parser.parse_args(argv)
    # What a run read and wrote, page by page, and a few gold rows for review go to standard error.
    logging.basicConfig(format="%(message)s")
    logging.getLogger("brewlake").setLevel(logging.INFO)
    print(json.dumps({"job": args.job, **args.run(args)}))
    return 0


if __name__ == "__main__":
    sys.exit(main())
