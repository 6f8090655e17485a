"""Reports without a SQL statement, checked against their laws, brute force or exact bounds."""

import collections
import math
import re
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from martspark.plans import consumption, feed, retail, words
from martspark.sources.tables import read_table

from tests.conftest import duck, tables

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_sorted_sales_positions(spark, scale):
    folder = tables(scale)
    out = retail.sales_sorted_descending(spark, folder).collect()
    source = read_table(spark, folder, "retail_lines").collect()
    assert sorted(r.position for r in out) == list(range(1, len(source) + 1))
    ordered = [r.state for r in sorted(out, key=lambda r: r.position)]
    non_null = [s.encode() for s in ordered if s is not None]
    assert non_null == sorted(non_null, reverse=True)
    assert all(s is None for s in ordered[len(non_null):])
    strip = lambda r: tuple(r)[:-1]
    assert collections.Counter(map(strip, out)) == collections.Counter(map(tuple, source))


def test_sort_key_must_be_text(spark):
    with pytest.raises(ValueError):
        retail.sales_sorted_descending(spark, tables("sf0.001"), "quantity")


def test_profit_report_lines_are_plain_decimals(spark):
    folder = tables("sf0.01")
    lines = [r.line for r in retail.profit_report_files(spark, folder).collect()]
    expected = duck(folder).sql(
        "SELECT coalesce(customer_id, ''), sum(profit) FROM retail_lines GROUP BY 1").fetchall()
    assert len(lines) == len(expected)
    for line in lines:
        assert re.fullmatch(r"[^\t]*\t(-?[0-9]+\.[0-9]{4})?", line), line
    want = {(k, "" if v is None else f"{v:.4f}") for k, v in expected}
    assert {tuple(line.split("\t")) for line in lines} == want


def _brute_force_feed(path):
    header = "ID_CONTRACT,ID_CONF,ID_CLIENT,ID_DATE,MONTANT_FACTURÉ,CONSOMMATION,CONSOMMATION_CUMULÉE,JOURS_AVANT_FIN_CONTRAT"
    valid, rejected = [], []
    for row in pq.read_table(path).to_pylist():
        text = row["line"][1:] if row["line"].startswith("﻿") else row["line"]
        text = text.strip("".join(chr(i) for i in range(33)))
        if text in ("", header):
            continue
        fields, cur, quoted = [], "", False
        for ch in text:
            if ch == '"':
                quoted = not quoted
            if ch == "," and not quoted:
                fields.append(cur)
                cur = ""
            else:
                cur += ch
        fields.append(cur)
        fields = [f[1:-1] if len(f) >= 2 and f[0] == f[-1] == '"' else f for f in fields]
        fields = [None if f == "NULL" else f for f in fields]
        values = None
        if len(fields) == 8 and fields[0] is not None:
            values = []
            for i, f in enumerate(fields):
                if f is None:
                    values.append(None)
                elif i == 4 and re.fullmatch(r"[+-]?[0-9]+(\.[0-9]{1,2})?", f) and abs(Decimal(f)) < 10 ** 16:
                    values.append(Decimal(f).quantize(Decimal("0.01")))
                elif i != 4 and re.fullmatch(r"[+-]?[0-9]+", f) and -(2 ** (31 if i == 5 else 63)) <= int(f) < 2 ** (31 if i == 5 else 63):
                    values.append(int(f))
                else:
                    values = None
                    break
        if values is None:
            rejected.append((row["file_name"], row["line_no"], row["line"]))
        else:
            valid.append((row["file_name"], row["line_no"], *values))
    return valid, rejected


@pytest.mark.parametrize("scale", SCALES)
def test_feed_ingest_matches_brute_force(spark, scale):
    folder = tables(scale)
    valid, rejected = _brute_force_feed(f"{folder}/feed_lines.parquet")
    got = [tuple(r) for r in feed.ingest_consumption_feed(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(valid, key=repr)
    bad = feed.consumption_feed_rejects(spark, folder).collect()
    assert sorted(((r.file_name, r.line_no, r.line) for r in bad), key=repr) == sorted(rejected, key=repr)
    assert all(r.reason for r in bad)


def test_feed_edge_lines(spark, workdir):
    from tests.conftest import write_table
    from martspark.schemas import FEED_LINES
    # Made-up delivered lines covering the cleaning and validation rules.
    lines = [
        ("f", 1, "﻿ID_CONTRACT,ID_CONF,ID_CLIENT,ID_DATE,MONTANT_FACTURÉ,CONSOMMATION,CONSOMMATION_CUMULÉE,JOURS_AVANT_FIN_CONTRAT\r"),
        ("f", 2, " 1,2,3,4,5.5,6,7,-8 \t"),
        ("f", 3, "   "),
        ("f", 4, "1,NULL,NULL,NULL,NULL,NULL,NULL,NULL"),
        ("f", 5, 'NULL,2,3,4,5,6,7,8'),
        ("f", 6, '1,2,3,4,"5,50",6,7,8'),
        ("f", 7, '1,2,3,4,"5.50",6,7,8'),
        ("f", 8, "1,2,3,4,5.555,6,7,8"),
        ("f", 9, "1,2,3,4,5,2147483648,7,8"),
        ("f", 10, "1,2,3,4,5,6,7,9223372036854775808"),
        ("f", 11, "1,2,3,4,5,6,7"),
        ("f", 12, "x1,2,3,4,5,6,7,8"),
        ("f", 13, "ID_CONTRACT,ID_CONF,ID_CLIENT,ID_DATE,MONTANT_FACTURÉ,CONSOMMATION,CONSOMMATION_CUMULÉE,JOURS_AVANT_FIN_CONTRAT"),
    ]
    write_table(spark, workdir, "feed_lines", lines, FEED_LINES)
    ok = {r.line_no: r for r in feed.ingest_consumption_feed(spark, workdir).collect()}
    bad = {r.line_no: r.reason for r in feed.consumption_feed_rejects(spark, workdir).collect()}
    assert sorted(ok) == [2, 4, 7]
    assert ok[2].billed_amount == Decimal("5.50") and ok[2].days_to_contract_end == -8
    assert ok[4].config_id is None and ok[4].consumption is None
    assert sorted(bad) == [5, 6, 8, 9, 10, 11, 12]
    assert "field count" in bad[11] and bad[5] == "missing contract_id"
    kept = [r.line_no for r in feed.feed_data_lines(spark, workdir).collect()]
    assert sorted(kept) == [2] + list(range(4, 13))


def test_feed_source_selection(spark):
    folder = tables("sf0.01")
    names = ["conso_reel/2023-01-01/p00.csv", "CONSO_REEL/2023-01-01/p00.csv", "nothing"]
    got = feed.feed_lines_by_source(spark, folder, names).collect()
    assert got and {r.file_name for r in got} == {names[0]}
    assert feed.feed_lines_by_source(spark, folder, []).count() == 0


@pytest.mark.parametrize("scale", SCALES)
def test_approximate_reports_within_bounds(spark, scale):
    folder = tables(scale)
    con = duck(folder)
    exact = dict(con.sql("SELECT state, count(DISTINCT customer_id) FROM retail_lines GROUP BY 1").fetchall())
    got = {r.state: r.approx_customers for r in retail.approx_distinct_customers_by_state(spark, folder).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)

    exact = {r.profile: r.n for r in spark.createDataFrame(con.sql(
        consumption.CONSUMPTION_BY_REGION_PROFILE_SQL.split("SELECT region_name")[0]
        + "SELECT profile, count(DISTINCT contract_id) AS n FROM meter_readings JOIN config_profiles "
          "USING (config_id) WHERE profile <> 'ERR' GROUP BY profile").df()).collect()}
    got = {r.profile: r.approx_contracts
           for r in consumption.approx_distinct_contracts_by_profile(spark, folder).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)

    values = collections.defaultdict(list)
    sql = consumption._profiles_sql(
        "SELECT region_name, days_to_contract_end FROM meter_readings JOIN regions USING (client_id)")
    for region, days in con.sql(sql).fetchall():
        values[region].append(days)
    for r in consumption.approx_median_days_left_by_region(spark, folder).collect():
        vals = values[r.region_name]
        n = len(vals)
        assert r.n == n
        below = sum(v < r.median_days for v in vals)
        above = sum(v > r.median_days for v in vals)
        assert below <= n / 2 + 0.01 * n and above <= n / 2 + 0.01 * n


@pytest.mark.parametrize("scale", SCALES)
def test_approx_top_words_bounds(spark, scale):
    folder = tables(scale)
    exact = dict(duck(folder).sql(words.WORD_COUNTS_SQL).fetchall())
    n = sum(exact.values())
    c_k = sorted(exact.values(), reverse=True)[9]
    got = words.approx_top_words(spark, folder).collect()
    assert len(got) <= 10
    for r in got:
        assert abs(r.approx_n - exact[r.word]) <= 0.001 * n
    returned = {r.word for r in got}
    assert all(w in returned for w, c in exact.items() if c > c_k + 0.002 * n)
    assert not any(w in returned for w, c in exact.items() if c < c_k - 0.002 * n)


def test_snapshot_store_merges_idempotently_in_any_order(spark, workdir):
    folder = tables("sf0.01")
    readings = read_table(spark, folder, "meter_readings")
    first, second = readings.randomSplit([0.5, 0.5], seed=3)
    store = consumption.SnapshotStore(spark, f"{workdir}/store")
    store.merge(second, "b")
    store.merge(first, "a")
    store.merge(second, "b")
    got = sorted(map(tuple, store.current().collect()), key=repr)
    want = sorted(map(tuple, consumption.upsert_meter_readings(spark, folder).collect()), key=repr)
    assert got == want
    # Folding into a base keeps the table; later deliveries still merge on top of it.
    third, fourth = first.randomSplit([0.5, 0.5], seed=5)
    other = consumption.SnapshotStore(spark, f"{workdir}/store2")
    other.merge(third, "c")
    assert other.compact() == 0
    other.merge(fourth, "d")
    other.merge(second, "b")
    assert other.compact() == 1
    other.merge(third, "c")
    assert sorted(map(tuple, other.current().collect()), key=repr) == want


def test_words_edge_cases(spark, workdir):
    from tests.conftest import write_table
    from martspark.schemas import CORPUS_LINES
    # Made-up text lines for counting and thresholds.
    data = [("f", i, "Spark") for i in range(10)] + [("f", 100 + i, "spark,") for i in range(11)] \
        + [("f", 200 + i, "SPARK") for i in range(9)] + [("f", 300 + i, "data.") for i in range(20)] \
        + [("g", 1, "  a"), ("g", 2, "  b"), ("g", 3, "   "), ("g", 4, "")]
    write_table(spark, workdir, "corpus_lines", data, CORPUS_LINES)
    assert sorted(map(tuple, words.frequent_words(spark, workdir).collect())) == [("spark", 10), ("spark", 11)]
    assert sorted(map(tuple, words.frequent_words_normalized(spark, workdir).collect())) == [("spark", 30)]
    top = words.top_words_keep_empty(spark, workdir, 1).collect()
    assert [(r.word, r.n) for r in top] == [("data.", 20)]
    stats = {r.file_name: r for r in words.corpus_file_stats(spark, workdir).collect()}
    assert stats["g"].n_lines == 4 and stats["g"].n_blank == 2 and stats["g"].n_tokens == 2
    keep = {r.word: r.n for r in words.top_words_keep_empty(spark, workdir, 99).collect()}
    assert keep[""] == 2


def test_feed_loader_adds_nothing_when_files_are_loaded_again(spark, workdir):
    folder = tables("odd")
    lines = read_table(spark, folder, "feed_lines")
    names = [r.file_name for r in lines.select("file_name").distinct().orderBy("file_name").collect()]
    first = lines.where(F.col("file_name").isin(names[: len(names) // 2]))
    loader = feed.FeedLoader(spark, f"{workdir}/feed")
    loader.load(first)
    loader.load(lines)
    loader.load(first)
    got = sorted(map(tuple, loader.snapshot().collect()), key=repr)
    want = sorted(map(tuple, feed.ingest_consumption_feed(spark, folder).collect()), key=repr)
    assert got == want
    got = sorted(map(tuple, loader.quarantine().collect()), key=repr)
    want = sorted(map(tuple, feed.consumption_feed_rejects(spark, folder).collect()), key=repr)
    assert got == want


def test_replayed_segment_adds_nothing(spark, workdir):
    from martspark.sources.segments import read_segments, write_segment
    df = spark.createDataFrame([(1, "a")], "k int, v string")
    assert write_segment(df, f"{workdir}/s/epoch=0")
    assert not write_segment(df, f"{workdir}/s/epoch=0")
    # A made-up abandoned attempt without a commit marker is ignored.
    import os
    os.makedirs(f"{workdir}/s/epoch=1/attempt=0-dead", exist_ok=True)
    from pyspark.sql import types as T
    out = read_segments(spark, f"{workdir}/s/epoch=*", df.schema, [T.StructField("epoch", T.LongType())])
    assert sorted(map(tuple, out.collect())) == [(1, "a", 0)]


@pytest.mark.parametrize("scale", SCALES)
def test_feed_file_audit_accounts_for_every_row(spark, scale):
    folder = tables(scale)
    valid, rejected = _brute_force_feed(f"{folder}/feed_lines.parquet")
    audit = {r.file_name: r for r in feed.feed_file_audit(spark, folder).collect()}
    for r in audit.values():
        assert r.n_lines == r.n_blank + r.n_headers + r.n_valid + r.n_rejected
    assert sum(r.n_valid for r in audit.values()) == len(valid)
    assert sum(r.n_rejected for r in audit.values()) == len(rejected)
    expected = duck(folder).sql(
        "SELECT file_name, count(*) - count(DISTINCT line_no) FROM feed_lines GROUP BY 1").fetchall()
    assert {k: v for k, v in expected} == {k: r.n_repeated for k, r in audit.items()}


def _energy_tables(spark, folder, configs, readings):
    from tests.conftest import write_table
    from martspark.schemas import METER_CONFIGS, METER_READINGS
    import datetime
    write_table(spark, folder, "meter_configs",
                [(cid, "0", kind, dial, datetime.date(2024, 1, 1), None, 6, "x") for cid, kind, dial in configs],
                METER_CONFIGS)
    write_table(spark, folder, "meter_readings",
                [(contract, cid, 1, 1, None, 5, 5, 10, datetime.datetime(2024, 1, 2)) for contract, cid in readings],
                METER_READINGS)


def test_contract_share_counts_unclassified_pairs_in_the_total(spark, workdir):
    # Made-up configurations: one pair each for RES1, PRO2 and an unclassified meter, each
    # reading repeated, plus a reading whose configuration does not exist.
    _energy_tables(spark, workdir, [(1, "Résidentiel", "Base"), (2, "Professionnel", "HP/HC"), (3, "Autre", "Base")],
                   [(10, 1), (10, 1), (20, 2), (20, 2), (30, 3), (30, 3), (40, 99)])
    got = sorted(map(tuple, consumption.contract_share_by_profile(spark, workdir).collect()))
    assert got == [("PRO2", 1, 33), ("RES1", 1, 33)]


def test_contract_under_two_configurations_counts_twice(spark, workdir):
    _energy_tables(spark, workdir, [(1, "Résidentiel", "Base"), (2, "Résidentiel", "Base"),
                                    (3, "Professionnel", "Base")],
                   [(10, 1), (10, 2), (20, 3)])
    got = sorted(map(tuple, consumption.contract_share_by_profile(spark, workdir).collect()))
    assert got == [("PRO1", 1, 33), ("RES1", 2, 66)]


def test_keywords_of_files_delivered_again(spark):
    # Made-up lines: "rain" stands in every file, and an accent written as a mark of its own makes another word.
    lines = [("a", 1, "Rain rain STORM storm-storm 12"), ("a", 2, "wind"), ("b", 1, "rain été été wind"), ("c", 1, "rain? 7 _"),
             ("d", 1, " RAIN ")]
    schema = "file_name string, line_no long, line string"
    once = sorted(map(tuple, words.file_keywords_of(spark.createDataFrame(lines, schema), 2).collect()))
    again = sorted(map(tuple, words.file_keywords_of(spark.createDataFrame(lines + lines[:3], schema), 2).collect()))
    assert once == again
    assert [(f, w, n, rank) for f, w, n, _, rank in once] == [
        ("a", "storm", 3, 1), ("a", "wind", 1, 2), ("b", "été", 1, 1), ("b", "été", 1, 2)]
    assert once[0][3] == round(3 * math.log(4), 9)
