"""Models over daily moves: next-day direction, return-shape clusters, volume forecasts.

Training runs on Spark ML (JVM-side, distributed); features are built with
windows per pair, each bounded by that pair's calendar span.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.numeric import pct_change, ratio
from candlewick.schemas import PAIR

DIRECTION_FEATURES = ["pct_0", "pct_1", "pct_2", "pct_3", "pct_4", "range_pct", "volume_ratio", "ma_gap"]


def direction_features(silver: DataFrame) -> DataFrame:
    """Per bar: recent moves, range, relative volume and distance from the 10-bar mean close,
    and the label ``up_next`` (the pair's next bar closes above its open; null on the last bar)."""
    w = Window.partitionBy(*PAIR).orderBy("date")
    rows = silver.select(*PAIR, F.col("date").cast("date").alias("date"), "open", "high", "low", "close", "volume")
    rows = rows.withColumn("pct_0", pct_change(F.col("open"), F.col("close")))
    rows = rows.withColumns({f"pct_{i}": F.lag("pct_0", i).over(w) for i in range(1, 5)})
    prior_vol = F.avg(F.col("volume").cast("double")).over(w.rowsBetween(-10, -1))
    mean_close = F.avg(F.col("close").cast("double")).over(w.rowsBetween(-9, 0))
    rows = rows.withColumns(
        {
            "range_pct": ratio(F.col("high") - F.col("low"), F.col("open")),
            "volume_ratio": F.when(prior_vol > 0, F.col("volume").cast("double") / prior_vol),
            "ma_gap": F.when(mean_close > 0, F.col("close").cast("double") / mean_close - 1),
            "_next_open": F.lead("open").over(w),
            "_next_close": F.lead("close").over(w),
        }
    )
    rows = rows.withColumn("up_next", F.when(F.col("_next_open").isNotNull(), (F.col("_next_close") > F.col("_next_open")).cast("double")))
    return rows.fillna(0.0, subset=DIRECTION_FEATURES).drop("_next_open", "_next_close")


def next_day_direction(silver: DataFrame, holdout_fraction: float = 0.2, seed: int = 7) -> DataFrame:
    """Train on earlier dates, measure accuracy on the latest ``holdout_fraction`` of dates,
    refit on everything labelled, and score each pair's latest bar.

    Output per pair: its latest date, prob_up, predicted_up, and the model's
    holdout accuracy, holdout size and the holdout's share of up days.
    """
    feats = direction_features(silver)
    labelled = feats.filter(F.col("up_next").isNotNull())
    dated = labelled.withColumn("_day", F.datediff("date", F.lit("1970-01-01")).cast("double"))
    cut = dated.approxQuantile("_day", [1 - holdout_fraction], 0.001)[0]
    assembler = VectorAssembler(inputCols=DIRECTION_FEATURES, outputCol="raw", handleInvalid="keep")
    scaler = StandardScaler(inputCol="raw", outputCol="features")
    lr = LogisticRegression(labelCol="up_next", featuresCol="features", maxIter=50, regParam=0.01)

    def fit(train: DataFrame):
        assembled = assembler.transform(train)
        scale = scaler.fit(assembled)
        model = lr.fit(scale.transform(assembled))
        return lambda df: model.transform(scale.transform(assembler.transform(df)))

    score_holdout = fit(dated.filter(F.col("_day") < cut))
    held = score_holdout(dated.filter(F.col("_day") >= cut))
    quality = held.agg(
        F.avg((F.col("prediction") == F.col("up_next")).cast("double")).alias("holdout_accuracy"),
        F.count(F.lit(1)).alias("holdout_rows"),
        F.avg("up_next").alias("holdout_up_share"),
    ).first()
    score = fit(labelled)
    latest_date = feats.groupBy(*PAIR).agg(F.max("date").alias("date"))
    latest = feats.join(latest_date, [*PAIR, "date"])
    scored = score(latest).select(
        *PAIR,
        "date",
        vector_to_array("probability")[1].alias("prob_up"),
        (F.col("prediction") == 1.0).alias("predicted_up"),
    )
    return scored.withColumns(
        {
            "holdout_accuracy": F.lit(quality["holdout_accuracy"]).cast("double"),
            "holdout_rows": F.lit(quality["holdout_rows"]).cast("bigint"),
            "holdout_up_share": F.lit(quality["holdout_up_share"]).cast("double"),
        }
    )


def return_shape_clusters(silver: DataFrame, k: int = 4, seed: int = 11) -> DataFrame:
    """Cluster pairs by the z-scored shape of their daily returns over the whole history.

    Each pair becomes a vector with a place for every day between the first and
    the last bar of any pair (days without a return count as no move),
    standardised within the pair so clusters group co-moving shapes rather
    than volatility levels.
    """
    rows = silver.select(*PAIR, F.col("date").cast("date").alias("date"), "close").filter(F.col("close") > 0)
    span = rows.agg(F.min("date").alias("first"), F.max("date").alias("last")).first()
    days = (span["last"] - span["first"]).days + 1 if span["last"] else 1
    w = Window.partitionBy(*PAIR).orderBy("date")
    daily = rows.withColumn("ret", F.log(F.col("close").cast("double") / F.lag("close").over(w).cast("double")))
    daily = daily.withColumn("idx", F.datediff("date", F.lit(span["first"]))).filter(F.col("ret").isNotNull())
    stats = Window.partitionBy(*PAIR)
    daily = daily.withColumn(
        "z",
        F.when(F.stddev_pop("ret").over(stats) > 0, (F.col("ret") - F.avg("ret").over(stats)) / F.stddev_pop("ret").over(stats)).otherwise(0.0),
    )
    per_pair = daily.groupBy(*PAIR).agg(F.map_from_entries(F.collect_list(F.struct("idx", "z"))).alias("m"), F.count(F.lit(1)).alias("n_days"))
    vec = F.transform(F.sequence(F.lit(0), F.lit(days - 1)), lambda i: F.coalesce(F.col("m")[i], F.lit(0.0)))
    data = per_pair.select(*PAIR, "n_days", array_to_vector(vec).alias("features"))
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(data)
    out = model.transform(data)
    return out.select(*PAIR, F.col("cluster").cast("int"), "n_days")


def volume_forecast(silver: DataFrame, horizon: int = 7, half_life: float = 28) -> DataFrame:
    """Per pair: log-volume level plus weekday effects, forecast for the ``horizon`` days after its last bar.

    Fitted by aggregation over all bars with a positive volume: the level is the mean log
    volume with a weight that halves every ``half_life`` bars back, a weekday's
    effect the mean deviation of its bars from the pair's mean.
    """
    bars = silver.select(*PAIR, F.col("date").cast("date").alias("date"), "volume")
    last = bars.groupBy(*PAIR).agg(F.max("date").alias("last_date"))
    w = Window.partitionBy(*PAIR).orderBy(F.col("date").desc())
    rows = bars.filter(F.col("volume") > 0).withColumn("weight", F.pow(F.lit(0.5), (F.row_number().over(w) - 1) / half_life))
    rows = rows.withColumns({"lv": F.log(F.col("volume").cast("double")), "wd": F.dayofweek("date")})
    pair_stats = rows.groupBy(*PAIR).agg(
        F.avg("lv").alias("mean_lv"),
        (F.sum(F.col("weight") * F.col("lv")) / F.sum("weight")).alias("level"),
        F.count(F.lit(1)).alias("n_bars"),
    ).join(last, PAIR)
    effects = rows.join(pair_stats, PAIR).groupBy(*PAIR, "wd").agg(F.avg(F.col("lv") - F.col("mean_lv")).alias("effect"))
    ahead = pair_stats.select(*PAIR, "level", "n_bars", F.explode(F.sequence(F.date_add("last_date", 1), F.date_add("last_date", horizon))).alias("forecast_date"))
    ahead = ahead.withColumn("wd", F.dayofweek("forecast_date"))
    joined = ahead.join(effects, [*PAIR, "wd"], "left")
    return joined.select(
        *PAIR,
        "forecast_date",
        F.date_format("forecast_date", "E").alias("weekday"),
        F.exp(F.col("level") + F.coalesce(F.col("effect"), F.lit(0.0))).alias("forecast_volume"),
        "n_bars",
    )
