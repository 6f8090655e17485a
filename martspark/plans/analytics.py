"""Consumption analytics on the snapshot star: per-contract forecasts, clusters of load
shapes, and a tariff-profile classifier that flags configurations whose recorded profile does
not fit their consumption.

Every step is a DataFrame aggregation partitioned by contract or configuration; the models
are Spark ML estimators, whose training passes run on the executors and only move model
parameters (centres, coefficients) between iterations.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, StringIndexer, VectorAssembler, IndexToString
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martspark.functions.tariff import UNCLASSIFIED
from martspark.operators.joins import lookup_join
from martspark.plans.consumption import calendar_dates, latest_snapshot, profiles_of
from martspark.session import shared_root
from martspark.sources.tables import read_table

# Values of the calendar dimension used as shape dimensions: seasons and kinds of day.
SEASONS = ["Hiver", "Printemps", "Été", "Automne"]
DAY_TYPES = ["Ouvré", "Week-end", "Férié"]
# ISO weekdays 1 (Monday) to 7 (Sunday), computed from the date itself.
WEEKDAYS = list(range(1, 8))


def daily_consumption(readings: DataFrame, days: DataFrame, key: str = "contract_id") -> DataFrame:
    """Consumption per ``key`` and calendar day over the corrected snapshot (latest delivery
    per snapshot key); readings of unknown days or without a consumption are left out."""
    current = latest_snapshot(readings).where(F.col("consumption").isNotNull())
    per_day = current.groupBy(key, "date_id").agg(F.sum("consumption").alias("consumption"))
    dated = calendar_dates(days).select("date_id", "calendar_date", "season", "day_type")
    return lookup_join(per_day, dated, "date_id", "date_id", ["calendar_date", "season", "day_type"])


def load_shape(daily: DataFrame, key: str) -> DataFrame:
    """Per ``key``: the share of its consumption on each weekday, each season and each kind of
    day, its mean daily consumption and its number of days."""
    total = F.sum("consumption")
    iso_day = F.expr("(dayofweek(calendar_date) + 5) % 7 + 1")

    def share(cond, name):
        return F.try_divide(F.coalesce(F.sum(F.when(cond, F.col("consumption"))), F.lit(0)), total).alias(name)

    aggs = [share(iso_day == d, f"weekday_{d}") for d in WEEKDAYS]
    aggs += [share(F.col("season") == s, f"season_{i}") for i, s in enumerate(SEASONS)]
    aggs += [share(F.col("day_type") == t, f"day_type_{i}") for i, t in enumerate(DAY_TYPES)]
    aggs += [F.avg("consumption").alias("mean_daily"), F.count(F.lit(1)).alias("n_days")]
    shaped = daily.groupBy(key).agg(*aggs)
    shape_cols = [c for c in shaped.columns if c.startswith(("weekday_", "season_", "day_type_"))]
    # A key whose consumption sums to zero has no shape; its shares are set to zero.
    return shaped.select(key, *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in shape_cols],
                         "mean_daily", "n_days")


def shape_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c.startswith(("weekday_", "season_", "day_type_"))]


# Forecast -----------------------------------------------------------------------------------

def weekday_means(daily: DataFrame, history_days: int = 56) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The forecasting model of each contract, fitted on its last ``history_days`` days:
    its mean per weekday, its overall mean, and its last known day."""
    daily = daily.select("contract_id", "calendar_date", "consumption").repartition("contract_id")
    last = daily.groupBy("contract_id").agg(F.max("calendar_date").alias("last_date"))
    recent = (daily.join(last, "contract_id")
              .where(F.col("calendar_date") > F.date_sub("last_date", history_days)))
    by_weekday = (recent.groupBy("contract_id", F.dayofweek("calendar_date").alias("dow"))
                  .agg(F.avg("consumption").alias("weekday_mean")))
    overall = recent.groupBy("contract_id").agg(F.avg("consumption").alias("overall_mean"),
                                                F.count(F.lit(1)).alias("n_history"))
    return by_weekday, overall, last


def predict(dates: DataFrame, by_weekday: DataFrame, overall: DataFrame) -> DataFrame:
    """Forecast for (contract_id, forecast_date) rows: the contract's mean on that weekday, or
    its overall mean when that weekday has no history."""
    keyed = dates.withColumn("dow", F.dayofweek("forecast_date"))
    out = keyed.join(by_weekday, ["contract_id", "dow"], "left").join(overall, "contract_id")
    return out.withColumn("forecast_consumption", F.coalesce("weekday_mean", "overall_mean")) \
              .drop("dow", "weekday_mean", "overall_mean")


def forecast_daily(daily: DataFrame, horizon: int = 7, history_days: int = 56) -> DataFrame:
    """Forecast each contract's consumption for the ``horizon`` days after its last known day.

    The forecast for a day is the contract's mean consumption on the same weekday over its
    last ``history_days`` days, or its overall mean over that period when that weekday has no
    history. Everything is partitioned by contract.
    """
    by_weekday, overall, last = weekday_means(daily, history_days)
    future = last.select("contract_id", "last_date",
                         F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("days_ahead"))
    future = future.select("contract_id", F.date_add("last_date", F.col("days_ahead")).alias("forecast_date"),
                           F.col("days_ahead").cast("int").alias("days_ahead"))
    return predict(future, by_weekday, overall).select(
        "contract_id", "forecast_date", "days_ahead", "forecast_consumption", "n_history")


def forecast_backtest(daily: DataFrame, horizon: int = 7, history_days: int = 56) -> DataFrame:
    """Score the forecast on held-out data: per contract, the days in the last ``horizon``
    days are hidden, the model is fitted on the days before, and its forecasts for the hidden
    days are compared with what was metered. Returns the mean absolute error and that of the
    naive forecast (the last metered day repeated). Contracts without history before the
    hidden days are left out."""
    daily = daily.select("contract_id", "calendar_date", "consumption")
    last = daily.groupBy("contract_id").agg(F.max("calendar_date").alias("_last"))
    tagged = daily.join(last, "contract_id").withColumn(
        "_held_out", F.col("calendar_date") > F.date_sub("_last", horizon))
    history = tagged.where(~F.col("_held_out")).select("contract_id", "calendar_date", "consumption")
    actual = tagged.where(F.col("_held_out")).select(
        "contract_id", F.col("calendar_date").alias("forecast_date"), F.col("consumption").alias("actual"))
    by_weekday, overall, _ = weekday_means(history, history_days)
    scored = predict(actual, by_weekday, overall)
    naive = history.groupBy("contract_id").agg(F.max_by("consumption", "calendar_date").alias("naive"))
    scored = scored.join(naive, "contract_id")
    return (scored.groupBy("contract_id")
            .agg(F.count(F.lit(1)).alias("n_scored"),
                 F.avg(F.abs(F.col("forecast_consumption") - F.col("actual"))).alias("mae"),
                 F.avg(F.abs(F.col("naive") - F.col("actual"))).alias("naive_mae")))


def consumption_forecast(spark: SparkSession, tables_dir: str, horizon: int = 7,
                         history_days: int = 56) -> DataFrame:
    """Per contract, forecast daily consumption for the next ``horizon`` days."""
    daily = daily_consumption(read_table(spark, tables_dir, "meter_readings"),
                              read_table(spark, tables_dir, "snapshot_days"))
    return forecast_daily(daily, horizon, history_days)


def consumption_forecast_accuracy(spark: SparkSession, tables_dir: str, horizon: int = 7,
                                  history_days: int = 56) -> DataFrame:
    """Held-out accuracy of :func:`consumption_forecast` per contract."""
    daily = daily_consumption(read_table(spark, tables_dir, "meter_readings"),
                              read_table(spark, tables_dir, "snapshot_days"))
    return forecast_backtest(daily, horizon, history_days)


# Clusters of load shapes ----------------------------------------------------------------------

def cluster_shapes(shapes: DataFrame, key: str, k: int = 4, max_iter: int = 100, tol: float = 1e-4,
                   seed: int = 7) -> DataFrame:
    """k-means over the weekday and season consumption shares, iterated until the centres
    move less than ``tol`` (or ``max_iter`` passes). Returns each key's cluster and its
    distance to the cluster centre."""
    cols = [c for c in shape_columns(shapes) if c.startswith(("weekday_", "season_"))]
    if shapes.isEmpty():
        return shapes.select(key, F.lit(None).cast("int").alias("cluster"),
                             F.lit(None).cast("double").alias("distance"), "n_days", "mean_daily")
    assembled = VectorAssembler(inputCols=cols, outputCol="features").transform(shapes)
    model = KMeans(k=k, maxIter=max_iter, tol=tol, seed=seed, featuresCol="features",
                   predictionCol="cluster").fit(assembled)
    centres = model.clusterCenters()
    spark = shapes.sparkSession
    centre_df = spark.createDataFrame([(i, [float(x) for x in c]) for i, c in enumerate(centres)],
                                      "cluster int, centre array<double>")
    assigned = model.transform(assembled).select(key, "cluster", vector_to_array("features").alias("_f"),
                                                 "n_days", "mean_daily")
    joined = assigned.join(F.broadcast(centre_df), "cluster")
    distance = F.sqrt(F.aggregate(F.zip_with("_f", "centre", lambda a, b: (a - b) * (a - b)),
                                  F.lit(0.0), lambda acc, x: acc + x))
    return joined.select(key, F.col("cluster").cast("int").alias("cluster"),
                         distance.alias("distance"), "n_days", "mean_daily")


def materialized(df: DataFrame) -> DataFrame:
    """Write a (small, per-key) feature table to the shared checkpoint folder, so iterative
    training passes read it instead of recomputing the aggregation from the fact table."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def load_profile_clusters(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    """Contracts grouped by the shape of their consumption over weekdays and seasons."""
    daily = daily_consumption(read_table(spark, tables_dir, "meter_readings"),
                              read_table(spark, tables_dir, "snapshot_days"))
    return cluster_shapes(materialized(load_shape(daily, "contract_id")), "contract_id", k)


# Profile classifier -----------------------------------------------------------------------

def config_shapes(readings: DataFrame, days: DataFrame) -> DataFrame:
    daily = daily_consumption(readings, days, key="config_id")
    return load_shape(daily, "config_id").withColumn("log_mean", F.log1p(F.greatest("mean_daily", F.lit(0.0))))


def fit_profile_model(labelled: DataFrame, features: list[str], reg: float = 0.01):
    """Multinomial logistic regression of the recorded profile on the shape features."""
    stages = [
        StringIndexer(inputCol="profile", outputCol="label", handleInvalid="skip"),
        VectorAssembler(inputCols=features, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", family="multinomial",
                           regParam=reg, maxIter=100),
    ]
    return Pipeline(stages=stages).fit(labelled)


def flag_profiles(model, shapes: DataFrame, features: list[str], flag_below: float = 0.1,
                  shares: dict[str, float] | None = None) -> DataFrame:
    """Predicted profile per configuration; flagged when the model gives the recorded profile
    a probability below ``flag_below`` times its share in ``shares`` (1 without them), so that a
    rare profile is not flagged for being rare. Unclassified configurations are always flagged,
    profiles that the model has never seen are not."""
    labels = model.stages[0].labels
    scored = shapes.withColumnRenamed("profile", "recorded_profile")
    # Without the first stage, which numbers the profiles and would drop rows with an unknown one.
    for stage in model.stages[1:]:
        scored = stage.transform(scored)
    probs = vector_to_array("probability")
    label_arr = F.array(*[F.lit(l) for l in labels])
    recorded_idx = F.array_position(label_arr, F.col("recorded_profile"))
    recorded_p = F.when(recorded_idx > 0, F.element_at(probs, recorded_idx.cast("int"))) \
        .when(F.col("recorded_profile") == UNCLASSIFIED, 0.0)
    share = F.coalesce(*(F.when(F.col("recorded_profile") == p, n) for p, n in (shares or {}).items()), F.lit(1.0))
    predicted = IndexToString(inputCol="prediction", outputCol="predicted_profile", labels=labels)
    scored = predicted.transform(scored)
    return scored.select("config_id", "recorded_profile", "predicted_profile",
                         F.array_max(probs).alias("confidence"),
                         recorded_p.alias("recorded_probability"),
                         F.coalesce(recorded_p < flag_below * share, F.lit(False)).alias("flagged"))


def profile_from_load_shape(spark: SparkSession, tables_dir: str, flag_below: float = 0.1) -> DataFrame:
    """Learn the tariff profile from each configuration's consumption shape and flag
    configurations whose recorded profile looks wrong. Each half of the configurations is judged
    by a model that learned from the classified ones of the other half, so no recorded profile
    speaks for itself; a model that tells no more than the profiles' shares flags none of them."""
    readings = read_table(spark, tables_dir, "meter_readings")
    days = read_table(spark, tables_dir, "snapshot_days")
    profiles = profiles_of(read_table(spark, tables_dir, "meter_configs")).select("config_id", "profile")
    shapes = materialized(config_shapes(readings, days).join(profiles, "config_id"))
    return judge_profiles(shapes, flag_below)


def judge_profiles(shapes: DataFrame, flag_below: float = 0.1) -> DataFrame:
    """:func:`flag_profiles` for every row of ``shapes``, by a model that has not seen it."""
    features = shape_columns(shapes) + ["log_mean"]
    half = F.pmod(F.xxhash64("config_id"), F.lit(2))
    labelled = shapes.where(F.col("profile") != UNCLASSIFIED)
    counts = {(r.half, r.profile): r.n for r in labelled.groupBy(half.alias("half"), "profile").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    if len({h for h, _ in counts}) < 2:
        # Too little to learn from: a half has no configuration with readings and a valid profile.
        return shapes.select("config_id", F.col("profile").alias("recorded_profile"),
                             F.lit(None).cast("string").alias("predicted_profile"),
                             F.lit(None).cast("double").alias("confidence"),
                             F.lit(None).cast("double").alias("recorded_probability"),
                             F.lit(None).cast("boolean").alias("flagged"))
    judged = []
    for h in (0, 1):
        seen = {p: n for (other, p), n in counts.items() if other != h}
        shares = {p: n / sum(seen.values()) for p, n in seen.items()}
        model = fit_profile_model(labelled.where(half != h), features)
        judged.append(flag_profiles(model, shapes.where(half == h), features, flag_below, shares))
    return judged[0].unionByName(judged[1])
