"""Supply periods, invoices, and energy spread over months, on made-up rows and by their laws."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from martspark import jobs
from martspark.operators.joins import as_of_join
from martspark.plans import stars, supply
from martspark.plans.consumption import upsert_meter_readings
from martspark.sources.reports import write_table

from tests.conftest import rows, tables

D = dt.date


def test_latest_period_that_had_begun(spark):
    # Contract 1 has a gap after its first end and a successor that starts early; contract 2 starts twice on one day.
    contracts = spark.createDataFrame(
        [(1, 3, D(2024, 1, 1)), (1, 4, D(2024, 6, 1)), (1, 4, D(2024, 6, 1)), (1, 5, D(2024, 5, 1)),
         (2, 1, D(2024, 1, 1)), (2, 2, D(2024, 1, 1))], "contract_id long, period_no int, period_start date")
    days = [(1, D(2023, 12, 31), None), (1, D(2024, 1, 1), 3), (1, D(2024, 4, 30), 3), (1, D(2024, 5, 1), 5),
            (1, D(2024, 6, 1), 4), (1, D(2030, 1, 1), 4), (2, D(2024, 1, 1), 2), (3, D(2024, 1, 1), None),
            (1, None, None), (None, D(2024, 6, 1), None), (1, D(2024, 6, 1), 4)]
    facts = spark.createDataFrame(days, "contract_id long, day date, expected int")
    for broadcast_bytes in (0, 1 << 20):
        found = as_of_join(facts, supply.periods_in_force(contracts), "contract_id", "day", "period_start", ["period_no"],
                           max_broadcast_bytes=broadcast_bytes).collect()
        assert len(found) == len(days) and all(r.expected == r.period_no for r in found)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_every_reading_is_invoiced_once_or_set_aside(spark, scale):
    folder = tables(scale)
    mart = supply.consumption_mart(spark, folder)
    current = upsert_meter_readings(spark, folder)
    assert mart.count() == current.count()
    assert mart.agg({"consumption": "sum"}).first() == current.agg({"consumption": "sum"}).first()
    invoiced = supply.contract_invoices(spark, folder).agg({"n_readings": "sum"}).first()[0]
    aside = supply.readings_without_invoice(spark, folder)
    assert invoiced == mart.where("period_no is not null").count()
    assert invoiced + aside.count() == mart.count()
    assert aside.where("reason is null").count() == 0


def test_reasons_for_readings_without_invoice(spark):
    folder = tables("sf0.01")
    known = {r[0] for r in spark.read.parquet(f"{folder}/supply_contracts.parquet").select("contract_id").collect()}
    for r in supply.readings_without_invoice(spark, folder).collect():
        assert r.reason == ("unknown day" if r.snapshot_date is None else
                            "before the first period" if r.contract_id in known else "no supply contract")


def test_reporting_table_is_divided_by_month(spark, workdir):
    mart = supply.consumption_mart(spark, tables("sf0.001"))
    path = write_table(mart, f"{workdir}/mart", month_of="snapshot_date")
    stored = spark.read.parquet(path)
    assert rows(stored.select(*mart.columns)) == rows(mart)
    assert stored.where("month is distinct from trunc(snapshot_date, 'month')").count() == 0
    jobs.run(spark, "consumption_mart", tables("sf0.001"), f"{workdir}/jobs", {})
    path = jobs.run(spark, "contract_invoices", tables("sf0.001"), f"{workdir}/jobs", {})
    assert rows(spark.read.parquet(f"{path}/invoices")) == rows(supply.contract_invoices(spark, tables("sf0.001")))
    assert rows(spark.read.parquet(f"{path}/set_aside")) == rows(supply.readings_without_invoice(spark, tables("sf0.001")))


def _by_day(spans):
    months = defaultdict(lambda: [0.0, 0.0])
    for first, last, *values in spans:
        n = (last - first).days + 1
        for i in range(n):
            month = (first + dt.timedelta(i)).replace(day=1)
            for at, value in enumerate(values):
                months[month][at] += (value or 0) / n
    return months


def test_spans_are_spread_like_day_by_day(spark):
    rng = random.Random(8)
    spans = [(D(2024, 1, 31), D(2024, 1, 31), 7, None), (D(2023, 12, 31), D(2024, 3, 1), 0, 5), (D(2030, 2, 1), D(2030, 2, 28), 28, 1)]
    for _ in range(300):
        first = D(2020, 1, 1) + dt.timedelta(rng.randrange(900))
        spans.append((first, first + dt.timedelta(rng.choice([0, 5, 40, 800])), rng.randrange(10 ** 9), rng.randrange(10 ** 6)))
    got = stars.spread_by_month(spark.createDataFrame(spans, "a date, b date, v long, c long"), "a", "b", ["v", "c"]).collect()
    want = _by_day(spans)
    assert {r.month for r in got} == set(want)
    for r in got:
        assert [r.v, r.c] == pytest.approx(want[r.month], rel=1e-9, abs=1e-6)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_energy_balance(spark, scale):
    from tests.conftest import duck
    got = {(r.year, r.month): r for r in stars.energy_balance_by_month(spark, tables(scale)).collect()}
    want = duck(tables(scale)).sql(stars.ENERGY_BALANCE_BY_MONTH_SQL).fetchall()
    assert set(got) == {w[:2] for w in want}
    for w in want:
        assert tuple(got[w[:2]])[2:4] == pytest.approx(w[2:4], rel=1e-9)
        assert tuple(got[w[:2]])[4:] == w[4:]


def test_unmatched_keys_are_those_counted(spark):
    counted = {tuple(r[:2]): r for r in stars.star_key_audit(spark, tables("sf0.01")).collect()}
    listed = defaultdict(list)
    for r in stars.unmatched_keys(spark, tables("sf0.01")).collect():
        listed[r.table_name, r.column_name].append(r.n_rows)
    assert len(counted) == 9 and set(listed) <= set(counted)
    for link, r in counted.items():
        assert (len(listed[link]), sum(listed[link])) == (r.n_unmatched_ids, r.n_unmatched)
