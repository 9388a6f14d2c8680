"""Command-line entry point, for ``spark-submit`` or ``python -m tallyspark``.

Examples::

    python -m tallyspark run --source sales.raw_orders --target sales.orders_enriched --reports
    python -m tallyspark ingest-csv --folder s3://bucket/uploads/ --target sales.raw_orders
    python -m tallyspark append-feed --feed sales.order_feed --target sales.orders_enriched
    python -m tallyspark merge-feed --feed sales.order_feed --target sales.orders_enriched
    python -m tallyspark history --target sales.orders_enriched
"""

from __future__ import annotations

import argparse
import sys

from tallyspark.plans.etl_job import run_pipeline
from tallyspark.plans.incremental import append_feed, merge_feed
from tallyspark.session import build_session
from tallyspark.sources.csv_upload import ingest_csv
from tallyspark.sources.tables import load_history, read_table


def main(argv: list[str] | None = None) -> int:
    """Parse the command line and run one job."""
    parser = argparse.ArgumentParser(prog="tallyspark", description="Sales ETL jobs on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)

    run = sub.add_parser("run", help="profile, enrich and publish a source table")
    run.add_argument("--source", required=True)
    run.add_argument("--target", required=True)
    run.add_argument("--format", default="parquet")
    run.add_argument("--no-reports", action="store_true", help="don't publish the standard reports as tables")

    csv = sub.add_parser("ingest-csv", help="load every CSV file under a folder into a table")
    csv.add_argument("--folder", required=True)
    csv.add_argument("--target", required=True)

    for name, text in (("append-feed", "append pending feed batches"), ("merge-feed", "upsert pending feed batches")):
        feed = sub.add_parser(name, help=text)
        feed.add_argument("--feed", required=True, help="feed table name")
        feed.add_argument("--target", required=True)
        feed.add_argument("--load-period", default=None, help="split pending batches into loads per day, month, ...")

    history = sub.add_parser("history", help="show the latest loads of a table")
    history.add_argument("--target", required=True)
    history.add_argument("-n", type=int, default=5)

    args = parser.parse_args(argv)
    spark = build_session()
    if args.command == "run":
        result = run_pipeline(spark, args.source, args.target, fmt=args.format, publish_reports=not args.no_reports)
        result.summary.show(truncate=False)
    elif args.command == "ingest-csv":
        print(ingest_csv(spark, args.folder, args.target))
    elif args.command in ("append-feed", "merge-feed"):
        load = append_feed if args.command == "append-feed" else merge_feed
        for result in load(spark, read_table(spark, args.feed), args.target, load_period=args.load_period):
            print(result)
    elif args.command == "history":
        load_history(spark, args.target, args.n).show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
