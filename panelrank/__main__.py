"""Command line: run the report, or keep the streaming tables current.

    python -m panelrank report --extracts DIR --out DIR [--csv]
    python -m panelrank stream-revisions --source DIR --table DIR --checkpoint DIR [--continuous]
    python -m panelrank stream-leaders --extracts DIR --source DIR --table DIR --checkpoint DIR

The session comes from ``SparkSession.builder.getOrCreate()``, so master,
memory and shuffle settings are those given to ``spark-submit``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from panelrank.plans.report import run_report
from panelrank.sources import extracts
from panelrank.streaming.common import run_to_end
from panelrank.streaming.leaders import start_leaders_stream
from panelrank.streaming.revisions import start_latest_revisions


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and run the chosen job."""
    parser = argparse.ArgumentParser(prog="panelrank")
    sub = parser.add_subparsers(dest="command", required=True)

    rep = sub.add_parser("report", help="profile the extracts, answer the six questions, write each answer")
    rep.add_argument("--extracts", required=True, help="folder holding the extracts")
    rep.add_argument("--csv", action="store_true", help="the extracts are CSV files with a header line")
    rep.add_argument("--out", required=True, help="folder to write the answers under")

    rev = sub.add_parser("stream-revisions", help="keep the latest revision of every figure current")
    rev.add_argument("--source", required=True, help="folder where revision files arrive")
    rev.add_argument("--table", required=True, help="stored latest-revision table")
    rev.add_argument("--checkpoint", required=True, help="checkpoint folder of the stream")
    rev.add_argument("--continuous", action="store_true", help="keep running instead of stopping when caught up")

    lead = sub.add_parser("stream-leaders", help="keep the year leaders current as history files arrive")
    lead.add_argument("--extracts", required=True, help="folder holding the snapshot extract")
    lead.add_argument("--source", required=True, help="folder where history files arrive")
    lead.add_argument("--table", required=True, help="stored leaders table")
    lead.add_argument("--checkpoint", required=True, help="checkpoint folder of the stream")

    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"panelrank-{args.command}").getOrCreate()
    if args.command == "report":
        run_report(spark, args.extracts, args.out, args.csv).show(truncate=False)
    elif args.command == "stream-revisions":
        query = start_latest_revisions(
            spark,
            args.source,
            args.table,
            args.checkpoint,
            available_now=not args.continuous,
            processing_time="1 minute" if args.continuous else None,
        )
        run_to_end(query)
    else:
        snapshot = extracts.read_snapshot(spark, args.extracts)
        run_to_end(start_leaders_stream(spark, snapshot, args.source, args.table, args.checkpoint))


if __name__ == "__main__":
    main()
