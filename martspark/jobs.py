"""Command-line jobs: run one report over a table folder and write its result.

    python -m martspark.jobs REPORT --tables DIR --out ROOT [--param NAME=VALUE ...]

``load_consumption_feed`` adds delivered feed lines to the stored snapshot and quarantine, and
``merge_meter_snapshot`` merges readings into the stored current snapshot; both can be re-run on
the same input without adding rows. ``compact_meter_snapshot`` makes that snapshot faster to read.

Text reports are written as TAB-separated lines (keys first, then values; nulls as empty
text) into a new folder ``ROOT/<REPORT>-<epoch second>``; the job fails rather than overwrite
an existing folder. Ranked and sorted reports are written in their order. Table reports
(deduplicated lines, the cleaned client directory) are written as Parquet tables, the reporting table of
the consumption star divided by month. Some reports come with a second table, such as the readings
that no invoice covers; then ``ROOT/<REPORT>-<epoch second>`` has a folder for each.

``energy_reports_from_files`` and ``order_comments_from_files`` read delivered files instead of tables:
``--files DIR`` names their folder, for the latter that of the customers, with ``--param order_files=DIR``.
"""

from __future__ import annotations

import argparse
import sys
import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martspark.operators.ordering import normalize_k
from martspark.plans import (analytics, baskets, consumption, deliveries, feed, purchasing, retail, shoppers, stars,
                             supply, words)
from martspark.sources.reports import report_folder, write_lines, write_table

# Report name -> (function, output kind, column giving the written order or None). For a table the
# column is a date by whose month it is divided.
CATALOG = {
    "profit_by_customer": (retail.profit_by_customer, "text", None),
    "profit_by_state_date": (retail.profit_by_state_date, "text", None),
    "profit_by_category_date": (retail.profit_by_category_date, "text", None),
    "order_line_summary": (retail.order_line_summary, "text", None),
    "sales_sorted_descending": (retail.sales_sorted_descending, "text", "position"),
    "profit_by_customer_ordered": (retail.profit_by_customer_ordered, "text", "position"),
    "top_customers_by_profit": (retail.top_customers_by_profit, "text", "rank"),
    "profit_by_region_month": (retail.profit_by_region_month, "text", None),
    "line_share_by_category": (retail.line_share_by_category, "text", None),
    "shipping_delay_by_mode": (retail.shipping_delay_by_mode, "text", None),
    "profit_by_customer_deduped": (retail.profit_by_customer_deduped, "text", None),
    "dedup_retail_lines": (retail.dedup_retail_lines, "table", None),
    "customer_order_comments": (shoppers.customer_order_comments, "text", None),
    "customer_order_report": (shoppers.customer_order_report, "text", None),
    "orders_per_shopper": (shoppers.orders_per_shopper, "text", None),
    "top_shoppers_by_orders": (shoppers.top_shoppers_by_orders, "text", "rank"),
    "shoppers_by_name": (shoppers.shoppers_by_name, "text", "position"),
    "orders_by_priority_level": (shoppers.orders_by_priority_level, "text", None),
    "order_comments_mentioning": (shoppers.order_comments_mentioning, "text", None),
    "config_profiles": (consumption.config_profiles, "text", None),
    "consumption_by_profile": (consumption.consumption_by_profile, "text", None),
    "avg_days_left_by_region": (consumption.avg_days_left_by_region, "text", None),
    "contract_share_by_profile": (consumption.contract_share_by_profile, "text", None),
    "consumption_by_profile_current": (consumption.consumption_by_profile_current, "text", None),
    "consumption_by_profile_month": (consumption.consumption_by_profile_month, "text", None),
    "consumption_by_region_profile": (consumption.consumption_by_region_profile, "text", None),
    "avg_consumption_by_day_type": (consumption.avg_consumption_by_day_type, "text", None),
    "latest_reading_per_contract": (consumption.latest_reading_per_contract, "table", None),
    "consumption_by_profile_season": (consumption.consumption_by_profile_season, "text", None),
    "late_readings_by_day": (consumption.late_readings_by_day, "text", None),
    "feed_file_audit": (feed.feed_file_audit, "text", None),
    "billed_by_region_month": (consumption.billed_by_region_month, "text", None),
    "clean_client_directory": (consumption.clean_client_directory, "table", None),
    "upsert_meter_readings": (consumption.upsert_meter_readings, "table", None),
    "contracts_by_year": (purchasing.contracts_by_year, "text", None),
    "avg_duration_by_producer_type": (purchasing.avg_duration_by_producer_type, "text", None),
    "contract_durations": (purchasing.contract_durations, "table", None),
    "purchase_volume_by_type_year": (purchasing.purchase_volume_by_type_year, "text", None),
    "top_producers_by_volume": (purchasing.top_producers_by_volume, "text", "rank"),
    "active_contract_volume_by_month": (purchasing.active_contract_volume_by_month, "text", None),
    "contract_share_by_producer_type": (purchasing.contract_share_by_producer_type, "text", None),
    "ingest_consumption_feed": (feed.ingest_consumption_feed, "table", None),
    "consumption_feed_rejects": (feed.consumption_feed_rejects, "table", None),
    "word_counts": (words.word_counts, "text", None),
    "top_words": (words.top_words, "text", "rank"),
    "frequent_words": (words.frequent_words, "text", None),
    "frequent_words_normalized": (words.frequent_words_normalized, "text", None),
    "top_words_normalized": (words.top_words_normalized, "text", "rank"),
    "top_words_keep_empty": (words.top_words_keep_empty, "text", "rank"),
    "word_counts_by_file": (words.word_counts_by_file, "text", None),
    "token_length_histogram": (words.token_length_histogram, "text", None),
    "corpus_file_stats": (words.corpus_file_stats, "text", None),
    "contract_end_alerts": (consumption.contract_end_alerts, "text", None),
    "consumption_mart": (supply.consumption_mart, "table", "snapshot_date"),
    "energy_balance_by_month": (stars.energy_balance_by_month, "text", None),
    "distributor_commitments": (purchasing.distributor_commitments, "text", None),
    "products_bought_together": (baskets.products_bought_together, "table", None),
    "file_keywords": (words.file_keywords, "table", None),
    "customer_retention": (baskets.customer_retention, "text", None),
    "supply_renewals_by_channel": (supply.supply_renewals_by_channel, "text", None),
    "contract_end_mismatches": (supply.contract_end_mismatches, "table", None),
    "consumption_forecast": (analytics.consumption_forecast, "table", None),
    "consumption_forecast_accuracy": (analytics.consumption_forecast_accuracy, "table", None),
    "load_profile_clusters": (analytics.load_profile_clusters, "table", None),
    "profile_from_load_shape": (analytics.profile_from_load_shape, "table", None),
}

# Reports that consist of several tables: name -> folder -> function.
TOGETHER = {
    "contract_invoices": {"invoices": supply.contract_invoices, "set_aside": supply.readings_without_invoice},
    "star_key_audit": {"audit": stars.star_key_audit, "unmatched": stars.unmatched_keys},
    "product_recommendations": {"recommendations": baskets.product_recommendations, "quality": baskets.recommendation_quality},
}

# Reports over delivered files.
FROM_FILES = {
    "energy_reports_from_files": deliveries.energy_reports_from_files,
    "order_comments_from_files": deliveries.order_comments_from_files,
}

_INT_PARAMS = {"k", "min_count", "min_length", "horizon", "history_days", "within_days",
               "lateness_days"}


def parse_params(pairs: list[str]) -> dict:
    """``NAME=VALUE`` pairs; integer parameters must be integers (k <= 0 becomes 1 with a
    warning); ``names`` is a comma-separated list."""
    params = {}
    for pair in pairs:
        name, _, value = pair.partition("=")
        if name == "k":
            params[name] = normalize_k(value)
        elif name in _INT_PARAMS:
            try:
                params[name] = int(value)
            except ValueError:
                raise SystemExit(f"{name} must be an integer, got {value!r}") from None
        elif name == "names":
            params[name] = [v for v in value.split(",") if v]
        else:
            params[name] = value
    return params


def write_result(df: DataFrame, kind: str, order: str | None, out_root: str, name: str) -> str:
    if kind == "table":
        return write_table(df, report_folder(out_root, f"{name}-"), month_of=order)
    cols = [c for c in df.columns]
    line = F.concat_ws("\t", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])
    lines = df.select(*([order] if order else []), line.alias("line"))
    if order:
        lines = lines.orderBy(order)
    return write_lines(lines, out_root, f"{name}-")


def load_feed(spark: SparkSession, tables_dir: str, out_root: str, params: dict) -> str:
    """Add delivered feed lines to the store ``<out>/consumption_feed`` (see ``feed.FeedLoader``);
    loading the same lines again adds no rows."""
    from martspark.sources.tables import read_table
    root = f"{out_root.rstrip('/')}/consumption_feed"
    feed.FeedLoader(spark, root).load(read_table(spark, tables_dir, "feed_lines"), params.get("load_id"))
    return root


def merge_snapshot(spark: SparkSession, tables_dir: str, out_root: str, params: dict) -> str:
    """Merge the readings of a table folder, as a new delivery, into the stored current snapshot
    ``<out>/meter_snapshot``; merging the same readings again changes nothing."""
    import uuid
    from martspark.sources.tables import read_table
    root = f"{out_root.rstrip('/')}/meter_snapshot"
    delivery = params.get("delivery_id") or uuid.uuid4().hex
    consumption.SnapshotStore(spark, root).merge(read_table(spark, tables_dir, "meter_readings"), delivery)
    return root


def compact_snapshot(spark: SparkSession, tables_dir: str, out_root: str, params: dict) -> str:
    """Fold the deliveries of ``<out>/meter_snapshot`` into one table, which makes reading it faster."""
    root = f"{out_root.rstrip('/')}/meter_snapshot"
    consumption.SnapshotStore(spark, root).compact()
    return root


# Jobs that maintain stored tables rather than writing one result.
MAINTENANCE = {"load_consumption_feed": load_feed, "merge_meter_snapshot": merge_snapshot,
               "compact_meter_snapshot": compact_snapshot}


def run(spark: SparkSession, report: str, tables_dir: str | None, out_root: str, params: dict,
        text_folder: str | None = None) -> str:
    """Run one report and write its result. Word reports can read a folder of text files
    (``text_folder``) instead of the ``corpus_lines`` table. For a report over delivered files,
    ``tables_dir`` is their folder."""
    if report in MAINTENANCE:
        return MAINTENANCE[report](spark, tables_dir, out_root, params)
    if report in TOGETHER:
        folder = report_folder(out_root, f"{report}-")
        for name, func in TOGETHER[report].items():
            write_table(func(spark, tables_dir, **params), f"{folder}/{name}")
        return folder
    if report in FROM_FILES:
        return write_result(FROM_FILES[report](spark, tables_dir, **params), "table", None, out_root, report)
    func, kind, order = CATALOG[report]
    if text_folder is not None:
        from martspark.sources.text import read_text_files
        over_lines = getattr(words, f"{report}_of", None)
        if over_lines is None or func.__module__ != words.__name__:
            raise SystemExit(f"{report} does not read text files")
        result = over_lines(read_text_files(spark, text_folder), **params)
    else:
        result = func(spark, tables_dir, **params)
    return write_result(result, kind, order, out_root, report)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="martspark.jobs", description=__doc__.split("\n\n")[0])
    parser.add_argument("report", choices=sorted([*CATALOG, *TOGETHER, *FROM_FILES]) + sorted(MAINTENANCE))
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--tables", help="folder of <table>.parquet inputs")
    source.add_argument("--files", help="folder of delivered files")
    source.add_argument("--text-folder", help="folder of text files (word reports)")
    parser.add_argument("--out", required=True, help="folder receiving the new result folder")
    parser.add_argument("--param", action="append", default=[], help="NAME=VALUE report parameter")
    args = parser.parse_args(argv)
    if (args.report in FROM_FILES) != (args.files is not None):
        parser.error("--files goes with the reports over delivered files only")
    with warnings.catch_warnings():
        warnings.simplefilter("always")
        params = parse_params(args.param)
    from martspark.session import build_session
    spark = build_session(app_name=f"martspark-{args.report}")
    print(run(spark, args.report, args.tables or args.files, args.out, params, args.text_folder))
    return 0


if __name__ == "__main__":
    sys.exit(main())
