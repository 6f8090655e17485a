"""Every report with a SQL statement of its result is compared with DuckDB running that
statement over the same tables, on the regular and on the odd (nulls, repeats) table sets."""

import decimal

import pytest

from martspark.plans import (baskets, basics, consumption, feed, files, purchasing, retail, shoppers, stars, supply,
                             words)
from martspark.streaming import reports as streams

from tests.conftest import duck, tables

REPORTS = [
    (supply.consumption_mart, supply.CONSUMPTION_MART_SQL),
    (supply.contract_invoices, supply.CONTRACT_INVOICES_SQL),
    (stars.star_key_audit, stars.STAR_KEY_AUDIT_SQL),
    (purchasing.distributor_commitments, purchasing.DISTRIBUTOR_COMMITMENTS_SQL),
    (baskets.products_bought_together, baskets.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (words.file_keywords, words.FILE_KEYWORDS_SQL),
    (baskets.customer_retention, baskets.CUSTOMER_RETENTION_SQL),
    (supply.supply_renewals_by_channel, supply.SUPPLY_RENEWALS_BY_CHANNEL_SQL),
    (supply.contract_end_mismatches, supply.CONTRACT_END_MISMATCHES_SQL),
    (retail.profit_by_customer, retail.PROFIT_BY_CUSTOMER_SQL),
    (retail.profit_by_state_date, retail.PROFIT_BY_STATE_DATE_SQL),
    (retail.profit_by_category_date, retail.PROFIT_BY_CATEGORY_DATE_SQL),
    (retail.order_line_summary, retail.ORDER_LINE_SUMMARY_SQL),
    (retail.profit_by_region_month, retail.PROFIT_BY_REGION_MONTH_SQL),
    (retail.line_share_by_category, retail.LINE_SHARE_BY_CATEGORY_SQL),
    (retail.shipping_delay_by_mode, retail.SHIPPING_DELAY_BY_MODE_SQL),
    (retail.top_customers_by_profit, retail.TOP_CUSTOMERS_BY_PROFIT_SQL),
    (retail.dedup_retail_lines, retail.DEDUP_RETAIL_LINES_SQL),
    (retail.profit_by_customer_deduped, retail.PROFIT_BY_CUSTOMER_DEDUPED_SQL),
    (retail.profit_by_customer_ordered, retail.PROFIT_BY_CUSTOMER_ORDERED_SQL),
    (retail.profit_report_files, retail.PROFIT_REPORT_FILES_SQL),
    (shoppers.customer_order_comments, shoppers.CUSTOMER_ORDER_COMMENTS_SQL),
    (shoppers.customer_order_report, shoppers.CUSTOMER_ORDER_REPORT_SQL),
    (shoppers.orders_per_shopper, shoppers.ORDERS_PER_SHOPPER_SQL),
    (shoppers.top_shoppers_by_orders, shoppers.TOP_SHOPPERS_BY_ORDERS_SQL),
    (shoppers.shoppers_by_name, shoppers.SHOPPERS_BY_NAME_SQL),
    (shoppers.orders_by_priority_level, shoppers.ORDERS_BY_PRIORITY_LEVEL_SQL),
    (shoppers.order_comments_mentioning, shoppers.ORDER_COMMENTS_MENTIONING_SQL),
    (consumption.config_profiles, consumption.CONFIG_PROFILES_SQL),
    (consumption.consumption_by_profile, consumption.CONSUMPTION_BY_PROFILE_SQL),
    (consumption.avg_days_left_by_region, consumption.AVG_DAYS_LEFT_BY_REGION_SQL),
    (consumption.contract_share_by_profile, consumption.CONTRACT_SHARE_BY_PROFILE_SQL),
    (consumption.consumption_by_profile_current, consumption.CONSUMPTION_BY_PROFILE_CURRENT_SQL),
    (consumption.consumption_by_profile_month, consumption.CONSUMPTION_BY_PROFILE_MONTH_SQL),
    (consumption.consumption_by_region_profile, consumption.CONSUMPTION_BY_REGION_PROFILE_SQL),
    (consumption.avg_consumption_by_day_type, consumption.AVG_CONSUMPTION_BY_DAY_TYPE_SQL),
    (consumption.latest_reading_per_contract, consumption.LATEST_READING_PER_CONTRACT_SQL),
    (consumption.consumption_by_profile_season, consumption.CONSUMPTION_BY_PROFILE_SEASON_SQL),
    (consumption.late_readings_by_day, consumption.LATE_READINGS_BY_DAY_SQL),
    (consumption.contract_end_alerts, consumption.CONTRACT_END_ALERTS_SQL),
    (consumption.billed_by_region_month, consumption.BILLED_BY_REGION_MONTH_SQL),
    (consumption.clean_client_directory, consumption.CLEAN_CLIENT_DIRECTORY_SQL),
    (consumption.upsert_meter_readings, consumption.UPSERT_METER_READINGS_SQL),
    (purchasing.contracts_by_year, purchasing.CONTRACTS_BY_YEAR_SQL),
    (purchasing.avg_duration_by_producer_type, purchasing.AVG_DURATION_BY_PRODUCER_TYPE_SQL),
    (purchasing.contract_durations, purchasing.CONTRACT_DURATIONS_SQL),
    (purchasing.purchase_volume_by_type_year, purchasing.PURCHASE_VOLUME_BY_TYPE_YEAR_SQL),
    (purchasing.top_producers_by_volume, purchasing.TOP_PRODUCERS_BY_VOLUME_SQL),
    (purchasing.tagged_calendars, purchasing.TAGGED_CALENDARS_SQL),
    (purchasing.active_contract_volume_by_month, purchasing.ACTIVE_CONTRACT_VOLUME_BY_MONTH_SQL),
    (purchasing.contract_share_by_producer_type, purchasing.CONTRACT_SHARE_BY_PRODUCER_TYPE_SQL),
    (feed.feed_data_lines, feed.FEED_DATA_LINES_SQL),
    (feed.feed_lines_by_source, feed.FEED_LINES_BY_SOURCE_SQL),
    (words.word_counts, words.WORD_COUNTS_SQL),
    (words.top_words, words.TOP_WORDS_SQL),
    (words.word_counts_by_file, words.WORD_COUNTS_BY_FILE_SQL),
    (words.token_length_histogram, words.TOKEN_LENGTH_HISTOGRAM_SQL),
    (words.corpus_file_stats, words.CORPUS_FILE_STATS_SQL),
    (words.frequent_words, words.FREQUENT_WORDS_SQL),
    (words.frequent_words_normalized, words.FREQUENT_WORDS_NORMALIZED_SQL),
    (words.top_words_normalized, words.TOP_WORDS_NORMALIZED_SQL),
    (words.top_words_keep_empty, words.TOP_WORDS_KEEP_EMPTY_SQL),
    (files.export_and_reload_configs, files.EXPORT_AND_RELOAD_CONFIGS_SQL),
    (basics.project_fields, basics.PROJECT_FIELDS_SQL),
    (basics.drop_blank_lines, basics.DROP_BLANK_LINES_SQL),
    (basics.drop_header_rows, basics.DROP_HEADER_ROWS_SQL),
    (basics.exclude_value, consumption.CLASSIFIED_PROFILES_SQL),
    (basics.having, basics.HAVING_SQL),
    (basics.inner_join, basics.INNER_JOIN_SQL),
    (basics.lookup_join, consumption.READINGS_WITH_PROFILE_SQL),
    (basics.star_join, purchasing.CONTRACTS_WITH_TYPE_AND_DATES_SQL),
    (basics.distinct_within, basics.DISTINCT_WITHIN_SQL),
    (basics.total_count, basics.TOTAL_COUNT_SQL),
    (basics.tokenize, basics.TOKENIZE_SQL),
    (basics.split_field, basics.SPLIT_FIELD_SQL),
    (basics.lowercase, basics.LOWERCASE_SQL),
    (basics.strip_punctuation, basics.STRIP_PUNCTUATION_SQL),
    (basics.text_length, basics.TEXT_LENGTH_SQL),
    (basics.trim_text, basics.TRIM_TEXT_SQL),
    (basics.parse_number, basics.PARSE_NUMBER_SQL),
    (basics.parse_date, basics.PARSE_DATE_SQL),
    (basics.date_from_parts, basics.DATE_FROM_PARTS_SQL),
    (streams.stream_word_counts, words.WORD_COUNTS_SQL),
    (streams.stream_top_words, words.TOP_WORDS_SQL),
    (streams.stream_profit_by_customer, retail.PROFIT_BY_CUSTOMER_SQL),
    (streams.stream_consumption_by_profile, consumption.CONSUMPTION_BY_PROFILE_SQL),
    (streams.stream_daily_consumption_cutoff, streams.DAILY_CONSUMPTION_CUTOFF_SQL),
    (streams.stream_upsert_meter_readings, consumption.UPSERT_METER_READINGS_SQL),
]


def _norm(value):
    if isinstance(value, float):
        return round(value, 6)
    return value


def _sorted(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def scale(request):
    folder = tables(request.param)
    return folder, duck(folder)


@pytest.mark.parametrize("report,sql", REPORTS, ids=[r.__name__ for r, _ in REPORTS])
def test_report_matches_sql(spark, scale, report, sql):
    folder, con = scale
    df = report(spark, folder)
    expected = con.sql(sql)
    assert df.columns == expected.columns
    assert _sorted(df.collect()) == _sorted(expected.fetchall())


def test_money_stays_exact_decimal(spark):
    df = shoppers.orders_per_shopper(spark, tables("sf0.01"))
    assert df.schema["total_price"].dataType.simpleString() == "decimal(25,2)"
    assert isinstance(df.first().total_price, decimal.Decimal)
