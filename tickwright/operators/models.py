"""Learned views of the market data: price direction and bar anomalies.

Both learn from aggregates whose size is bounded by the time span and the
number of symbols, not by the tick volume, and both train with Spark's
distributed estimators or mergeable aggregates.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialized
from .analytics import windowed_average

DIRECTION_LAGS = 3


def direction_features(averages: DataFrame, lags: int = DIRECTION_LAGS) -> DataFrame:
    """Per symbol and window end: returns of the current average against each of
    the ``lags`` preceding windows that hold ticks, and the label (does the next
    window with ticks have a higher average). Windows without a full history or
    without a next window are left out.

    The input holds one row per symbol and window, so a symbol contributes at
    most one row per window of the time span, whatever its tick volume; the
    ordering per symbol runs over that bounded series."""
    by_time = Window.partitionBy("symbol").orderBy("timestamp")
    lagged = averages.select(
        "symbol",
        "timestamp",
        F.col("average").alias("a0"),
        *[F.lag("average", k).over(by_time).alias(f"a{k}") for k in range(1, lags + 1)],
        F.lead("average", 1).over(by_time).alias("next_average"),
        F.lead("timestamp", 1).over(by_time).alias("next_timestamp"),
        (F.col("timestamp") - F.lag("timestamp", 1).over(by_time)).cast("double").alias("gap_seconds"),
    )
    complete = F.col("next_average").isNotNull() & (F.col("a0") > 0)
    for k in range(1, lags + 1):
        complete = complete & (F.col(f"a{k}") > 0)
    feats = [(F.col(f"a{k - 1}") / F.col(f"a{k}") - 1.0).alias(f"r{k}") for k in range(1, lags + 1)]
    return lagged.where(complete).select(
        "symbol",
        "timestamp",
        F.col("a0").alias("average"),
        *feats,
        F.log1p("gap_seconds").alias("log_gap"),
        (F.col("next_average") > F.col("a0")).cast("double").alias("label"),
        "next_timestamp",
    )


def price_direction_model(
    ticks: DataFrame,
    window: str = "30 seconds",
    holdout_fraction: float = 0.2,
) -> DataFrame:
    """Train a logistic regression on the earlier windows and score the latest
    ``holdout_fraction`` of the time span (a time split, so no future window
    informs the model). Returns the held-out windows with their features, the
    true label, the predicted probability of a rise and the prediction."""
    averages = windowed_average(ticks, window=window)
    data = materialized(direction_features(averages), "direction-features")
    names = [f"r{k}" for k in range(1, DIRECTION_LAGS + 1)] + ["log_gap"]
    first, last = data.agg(F.min("timestamp"), F.max("timestamp")).first()
    if first is None:
        return data.select(
            "symbol", "timestamp", "average", *names, "label",
            F.lit(None).cast("double").alias("probability"), F.lit(None).cast("double").alias("prediction"),
        )
    cut = last - (last - first) * holdout_fraction
    assembler = VectorAssembler(inputCols=names, outputCol="features", handleInvalid="skip")
    # A window's label comes from the next one, which must lie before the cut too.
    train = assembler.transform(data.where(F.col("next_timestamp") < cut))
    test = assembler.transform(data.where(F.col("timestamp") >= cut))
    model = LogisticRegression(maxIter=50, regParam=0.01, labelCol="label").fit(train)
    return model.transform(test).select(
        "symbol",
        "timestamp",
        "average",
        *names,
        "label",
        vector_to_array("probability")[1].alias("probability"),
        "prediction",
    )


def direction_accuracy(scored: DataFrame) -> DataFrame:
    """One row summarising scored held-out windows: how many, the share
    predicted correctly, and the share a constant guess of the majority
    direction would get right."""
    rise = F.avg("label")
    return scored.agg(
        F.count(F.lit(1)).alias("windows"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        F.greatest(rise, 1 - rise).alias("majority_baseline"),
    )


def bar_anomaly_scores(history: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Score each stored bar against its symbol's normal behaviour.

    Per symbol, the mean and standard deviation of the bar return
    (close/open - 1), of the bar range ((high - low)/open) and of log volume
    are learned with mergeable aggregates; each bar's score is its largest
    absolute z-score. Bars with a zero open (absent prices stored as 0.0) get
    no return or range score. ``anomaly`` marks scores above ``threshold``."""
    open_ok = F.col("open_price") > 0
    feats = history.select(
        "stock_symbol",
        "trade_time",
        "trade_date",
        "open_price",
        "close_price",
        "volume",
        F.when(open_ok, F.col("close_price") / F.col("open_price") - 1.0).alias("ret"),
        F.when(open_ok, (F.col("high_price") - F.col("low_price")) / F.col("open_price")).alias("rng"),
        F.log1p(F.greatest(F.col("volume"), F.lit(0.0))).alias("lvol"),
    )
    names = ["ret", "rng", "lvol"]
    stats = feats.groupBy("stock_symbol").agg(
        *[F.avg(n).alias(f"{n}_mean") for n in names],
        *[F.stddev_samp(n).alias(f"{n}_sd") for n in names],
    )
    joined = feats.join(stats, "stock_symbol")

    def z(n: str):
        sd = F.col(f"{n}_sd")
        return F.when(sd > 0, (F.col(n) - F.col(f"{n}_mean")) / sd)

    zs = [z(n).alias(f"{n}_z") for n in names]
    scored = joined.select("stock_symbol", "trade_time", "trade_date", "close_price", "volume", *zs)
    score = F.greatest(*[F.abs(F.col(f"{n}_z")) for n in names])
    return scored.select(
        "stock_symbol",
        "trade_time",
        "trade_date",
        "close_price",
        "volume",
        F.col("ret_z").alias("return_z"),
        F.col("rng_z").alias("range_z"),
        F.col("lvol_z").alias("volume_z"),
        F.coalesce(score, F.lit(0.0)).alias("score"),
        (F.coalesce(score, F.lit(0.0)) > threshold).alias("anomaly"),
    )
