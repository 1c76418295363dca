"""Command line: ``python -m carestar <command> ...``.

  refresh  --source DIR --warehouse DIR [--since TS] [--as-of DATE]
           apply the raw rows (all, or those loaded since TS) to a warehouse
  refresh  --ingested DIR --warehouse DIR [--as-of DATE]
           apply the files that ``ingest`` has loaded since the last refresh
  report   NAME [--source DIR] [--warehouse DIR] [--rows N]
           run one report job, on a stored warehouse if given, and print its first rows
  ingest   --landing DIR --warehouse DIR --checkpoints DIR [--every INTERVAL]
           load new landed files of all feeds (once, or continuously)
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import functions as F


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="carestar")
    sub = parser.add_subparsers(dest="command", required=True)
    ref = sub.add_parser("refresh")
    feed = ref.add_mutually_exclusive_group(required=True)
    feed.add_argument("--source")
    feed.add_argument("--ingested")
    ref.add_argument("--warehouse", required=True)
    ref.add_argument("--since")
    ref.add_argument("--as-of", default=dt.date.today().isoformat())
    rep = sub.add_parser("report")
    rep.add_argument("name")
    rep.add_argument("--source")
    rep.add_argument("--warehouse")
    rep.add_argument("--rows", type=int, default=20)
    ing = sub.add_parser("ingest")
    ing.add_argument("--landing", required=True)
    ing.add_argument("--warehouse", required=True)
    ing.add_argument("--checkpoints", required=True)
    ing.add_argument("--every")
    args = parser.parse_args(argv)

    from carestar.session import build_session
    spark = build_session()
    if args.command == "refresh" and args.ingested:
        from carestar.plans.refresh import refresh_from_streams
        refresh_from_streams(spark, args.ingested, args.warehouse,
                             dt.date.fromisoformat(args.as_of)).show(truncate=False)
    elif args.command == "refresh":
        from carestar.plans.refresh import _raw_batch, run_batch
        from carestar.plans.warehouse import Warehouse
        where = F.col("load_time") > F.lit(args.since).cast("timestamp") if args.since else None
        counts = run_batch(spark, Warehouse(spark, args.warehouse), _raw_batch(spark, args.source, where),
                           dt.date.fromisoformat(args.as_of), raw_tables=_raw_batch(spark, args.source))
        counts.show(truncate=False)
    elif args.command == "report":
        from carestar.plans import jobs
        stored = {"warehouse": args.warehouse} if args.warehouse else {}
        getattr(jobs, args.name)(spark, args.source, **stored).show(args.rows, truncate=False)
    else:
        from carestar.streaming.ingest import FEEDS, FeedIngest, catch_up
        if args.every is None:
            catch_up(spark, args.landing, args.warehouse, args.checkpoints).show()
            return
        queries = [FeedIngest(spark, args.landing, args.warehouse, feed,
                              f"{args.checkpoints.rstrip('/')}/{feed}")
                   .start(available_now=False, processing_time=args.every) for feed in FEEDS]
        for q in queries:
            q.awaitTermination()


if __name__ == "__main__":
    main()
