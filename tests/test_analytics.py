"""Forecasts, clusters and the profile classifier on made-up readings with a known structure."""

import datetime
import random

import pytest
from pyspark.sql import functions as F

from martspark.plans import analytics as A
from martspark.schemas import METER_CONFIGS, METER_READINGS

from tests.conftest import tables, write_table


def _daily(spark, data):
    return spark.createDataFrame(data, "contract_id bigint, calendar_date date, consumption bigint")


def test_forecast_uses_recent_same_weekday_means(spark):
    start = datetime.date(2024, 1, 1)
    rnd = random.Random(1)
    data = []
    for contract in (1, 2):
        for i in range(120):
            day = start + datetime.timedelta(days=i)
            if contract == 2 and day.weekday() == 2:
                continue  # made-up gap: contract 2 never reports on Wednesdays
            data.append((contract, day, 10 * (day.weekday() + 1) + rnd.randint(0, 3) + 100 * contract))
    out = A.forecast_daily(_daily(spark, data), horizon=7, history_days=56).collect()
    assert len(out) == 14
    for row in out:
        rows = [(d, c) for k, d, c in data if k == row.contract_id]
        last = max(d for d, _ in rows)
        recent = [(d, c) for d, c in rows if d > last - datetime.timedelta(days=56)]
        same = [c for d, c in recent if d.weekday() == row.forecast_date.weekday()]
        expected = sum(same) / len(same) if same else sum(c for _, c in recent) / len(recent)
        assert row.forecast_date == last + datetime.timedelta(days=row.days_ahead)
        assert row.forecast_consumption == pytest.approx(expected)
        assert row.n_history == len(recent)


def _shapes(spark, rows):
    cols = [f"weekday_{d}" for d in range(1, 8)] + [f"season_{i}" for i in range(4)]
    schema = "contract_id bigint, " + ", ".join(f"{c} double" for c in cols) + ", mean_daily double, n_days bigint"
    return spark.createDataFrame(rows, schema), cols


def test_clusters_separate_weekday_and_weekend_shapes(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(60):
        weekend = i % 2 == 1
        w = [0.1] * 5 + [0.25, 0.25] if weekend else [0.18] * 5 + [0.05, 0.05]
        w = [x + rnd.uniform(-0.01, 0.01) for x in w]
        rows.append((i, *w, 0.25, 0.25, 0.25, 0.25, 10.0, 30))
    shapes, cols = _shapes(spark, rows)
    out = {r.contract_id: r for r in A.cluster_shapes(shapes, "contract_id", k=2).collect()}
    groups = {out[i].cluster for i in range(0, 60, 2)}, {out[i].cluster for i in range(1, 60, 2)}
    assert len(groups[0]) == 1 and len(groups[1]) == 1 and groups[0] != groups[1]
    assert all(r.distance < 0.1 for r in out.values())


def test_profile_classifier_learns_shapes_and_flags_mislabelled(spark):
    rnd = random.Random(5)
    shapes_by_profile = {"RES1": [0.1] * 5 + [0.25, 0.25], "PRO1": [0.19] * 5 + [0.025, 0.025],
                         "ENT4": [1 / 7] * 7}
    rows = []
    for i in range(600):
        profile = list(shapes_by_profile)[i % 3]
        w = [x + rnd.uniform(-0.01, 0.01) for x in shapes_by_profile[profile]]
        recorded = profile
        if i >= 590:
            recorded = "PRO1" if profile == "RES1" else "RES1"  # made-up wrong labels
        rows.append((i, *w, 0.25, 0.25, 0.25, 0.25, 0.7, 0.2, 0.1, 10.0, 30, 2.4, recorded))
    cols = ([f"weekday_{d}" for d in range(1, 8)] + [f"season_{i}" for i in range(4)]
            + [f"day_type_{i}" for i in range(3)])
    schema = ("config_id bigint, " + ", ".join(f"{c} double" for c in cols)
              + ", mean_daily double, n_days bigint, log_mean double, profile string")
    df = spark.createDataFrame(rows, schema)
    features = cols + ["log_mean"]
    train = df.where((F.col("config_id") % 5 != 0) & (F.col("config_id") < 590))
    held_out = df.where((F.col("config_id") % 5 == 0) & (F.col("config_id") < 590))
    model = A.fit_profile_model(train, features)
    scored = A.flag_profiles(model, held_out, features).collect()
    accuracy = sum(r.predicted_profile == r.recorded_profile for r in scored) / len(scored)
    assert accuracy > 0.95
    flagged = A.flag_profiles(model, df.where(F.col("config_id") >= 590), features).collect()
    assert sum(r.flagged for r in flagged) >= 8


def test_shapes_without_information_flag_nothing(spark):
    # Made-up configurations whose shape has nothing to do with their profile, one of which is rare.
    rnd = random.Random(7)
    rows = [(i, rnd.random(), rnd.random(), 1.0, 30, rnd.random(), "ENT4" if i % 40 == 0 else "ERR" if i % 50 == 1 else "RES1")
            for i in range(2000)]
    shapes = spark.createDataFrame(rows, "config_id long, weekday_1 double, season_0 double, mean_daily double, n_days long, "
                                         "log_mean double, profile string")
    judged = A.judge_profiles(shapes).collect()
    assert len(judged) == 2000
    assert all(r.flagged == (r.recorded_profile == "ERR") for r in judged)


def test_reports_run_on_tables(spark):
    folder = tables("sf0.001")
    assert A.consumption_forecast(spark, folder).count() > 0
    assert A.load_profile_clusters(spark, folder).where(F.col("cluster").isNull()).count() == 0
    out = A.profile_from_load_shape(spark, folder)
    assert set(out.columns) >= {"config_id", "recorded_profile", "predicted_profile", "flagged"}


def _readings(spark, folder, consumption):
    """Made-up readings: contract and configuration i have the i-th consumption on each of ten days."""
    received = datetime.datetime(2024, 1, 1)
    known = {"client_id": 1, "cumulative_consumption": 0, "days_to_contract_end": 1, "received_at": received}
    rows = [dict.fromkeys(METER_READINGS.names) | known | {"contract_id": i, "config_id": i, "date_id": day, "consumption": c}
            for i, c in enumerate(consumption, 1) for day in range(1, 11)]
    write_table(spark, folder, "meter_readings", [tuple(r.values()) for r in rows], METER_READINGS)
    spark.read.parquet(f"{tables('sf0.001')}/snapshot_days.parquet").write.parquet(f"{folder}/snapshot_days.parquet")


def test_contracts_without_consumption_are_clustered_too(spark, workdir):
    _readings(spark, workdir, [0, 5, 7, 0, 9])
    found = {r.contract_id: r for r in A.load_profile_clusters(spark, workdir, k=2).collect()}
    assert set(found) == {1, 2, 3, 4, 5}
    assert found[1].cluster == found[4].cluster != found[2].cluster == found[3].cluster == found[5].cluster


def test_configurations_without_consumption_are_judged_too(spark, workdir):
    _readings(spark, workdir, [0 if i % 10 == 0 else i for i in range(60)])
    # Made-up configurations; the last ten have readings only.
    kinds = [("Résidentiel", "Base"), ("Professionnel", "Base")]
    configs = [dict.fromkeys(METER_CONFIGS.names) | {"config_id": i, "profile_type": kinds[i % 2][0], "dials": kinds[i % 2][1]}
               for i in range(1, 51)]
    write_table(spark, workdir, "meter_configs", [tuple(c.values()) for c in configs], METER_CONFIGS)
    found = A.profile_from_load_shape(spark, workdir).collect()
    assert sorted(r.config_id for r in found) == list(range(1, 51))
    assert all(r.predicted_profile and 0 < r.confidence <= 1 for r in found)


def test_backtest_scores_hidden_days_like_brute_force(spark):
    start = datetime.date(2024, 3, 1)
    rnd = random.Random(9)
    data = [(c, start + datetime.timedelta(days=i), rnd.randint(0, 50) + 10 * ((start + datetime.timedelta(days=i)).weekday()))
            for c in (1, 2, 3) for i in range(90) if not (c == 3 and 80 <= i < 83)]
    got = {r.contract_id: r for r in A.forecast_backtest(_daily(spark, data), horizon=7, history_days=28).collect()}
    for contract in (1, 2, 3):
        rows = sorted((d, v) for k, d, v in data if k == contract)
        last = rows[-1][0]
        hidden = [(d, v) for d, v in rows if d > last - datetime.timedelta(days=7)]
        history = [(d, v) for d, v in rows if d <= last - datetime.timedelta(days=7)]
        h_last = history[-1][0]
        recent = [(d, v) for d, v in history if d > h_last - datetime.timedelta(days=28)]
        errors, naive_errors = [], []
        for d, v in hidden:
            same = [x for e, x in recent if e.weekday() == d.weekday()]
            guess = sum(same) / len(same) if same else sum(x for _, x in recent) / len(recent)
            errors.append(abs(guess - v))
            naive_errors.append(abs(history[-1][1] - v))
        assert got[contract].n_scored == len(hidden)
        assert got[contract].mae == pytest.approx(sum(errors) / len(errors))
        assert got[contract].naive_mae == pytest.approx(sum(naive_errors) / len(naive_errors))
