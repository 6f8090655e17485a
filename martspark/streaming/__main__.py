"""Command line for the streaming reports: process everything delivered so far, then stop.

    python -m martspark.streaming word_counts --source DIR --state DIR
    python -m martspark.streaming consumption_by_profile --source DIR --state DIR --configs TABLE
    python -m martspark.streaming daily_consumption --source DIR --state DIR --days TABLE
    python -m martspark.streaming ingest_feed --source DIR --state DIR
    python -m martspark.streaming upsert_readings --source DIR --state DIR
    python -m martspark.streaming profit_by_customer --source DIR --state DIR

``--source`` is the folder receiving delivered Parquet files; ``--state`` keeps the stream's
checkpoint and its output, so running the same command again later processes only new files.
"""

from __future__ import annotations

import argparse
import sys

from martspark import schemas
from martspark.plans.consumption import SnapshotStore
from martspark.sources.tables import read_parquet
from martspark.streaming import reports as S

STREAMS = ["word_counts", "profit_by_customer", "consumption_by_profile", "daily_consumption",
           "ingest_feed", "upsert_readings"]


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="martspark.streaming", description=__doc__.split("\n\n")[0])
    parser.add_argument("stream", choices=STREAMS)
    parser.add_argument("--source", required=True)
    parser.add_argument("--state", required=True)
    parser.add_argument("--configs", help="meter_configs table (consumption_by_profile)")
    parser.add_argument("--days", help="snapshot_days table (daily_consumption)")
    parser.add_argument("--max-files-per-trigger", type=int, default=None)
    args = parser.parse_args(argv)
    from martspark.session import build_session
    spark = build_session(app_name=f"martspark-stream-{args.stream}")
    folders = S.StreamFolders(f"{args.state}/checkpoint", f"{args.state}/output")
    limit = args.max_files_per_trigger
    if args.stream == "word_counts":
        S.run_word_counts(spark, args.source, folders, limit)
    elif args.stream == "profit_by_customer":
        S.run_profit_by_customer(spark, args.source, folders, limit)
    elif args.stream == "consumption_by_profile":
        configs = read_parquet(spark, args.configs, schemas.METER_CONFIGS)
        S.run_consumption_by_profile(spark, args.source, configs, folders, limit)
    elif args.stream == "daily_consumption":
        days = read_parquet(spark, args.days, schemas.CALENDAR_DAYS)
        S.run_daily_consumption(spark, args.source, days, folders, limit)
    elif args.stream == "ingest_feed":
        S.run_feed_ingest(spark, args.source, folders, limit)
    else:
        S.run_snapshot_upserts(spark, args.source, SnapshotStore(spark, folders.output),
                               folders.checkpoint, limit)
    print(folders.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
