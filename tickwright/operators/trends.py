"""Long-term figures of each symbol from the bar history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def daily_trend(history: DataFrame) -> DataFrame:
    """Per symbol and date its last close, the volume-weighted price and the mean close
    over the latest 5 and 20 dates with bars (null while there are fewer).

    A close of 0.0 stands for a missing price and is passed over. The bars of a date are
    added up before the shuffle; the windows see one row a symbol and date."""
    days = history.where("close_price <> 0").groupBy("stock_symbol", "trade_date").agg(
        F.max_by("close_price", "trade_time").alias("close"),
        F.sum(F.col("close_price") * F.col("volume")).alias("paid"),
        F.sum("volume").alias("volume"),
    )
    in_order = Window.partitionBy("stock_symbol").orderBy("trade_date")

    def mean_of(dates: int):
        last = in_order.rowsBetween(1 - dates, 0)
        return F.when(F.count("close").over(last) == dates, F.avg("close").over(last)).alias(f"average_{dates}")

    weighted = F.when(F.col("volume") != 0, F.col("paid") / F.col("volume"))
    return days.select("stock_symbol", "trade_date", "close", weighted.alias("vwap"), mean_of(5), mean_of(20))


def market_beta(trend: DataFrame) -> DataFrame:
    """Per symbol with two daily returns or more: their number, their sample standard
    deviation, and beta: how strongly they follow the mean return of all symbols (null
    if that did not move). ``trend`` has the daily closes."""
    before = F.lag("close").over(Window.partitionBy("stock_symbol").orderBy("trade_date"))
    returns = trend.select("stock_symbol", "trade_date", (F.col("close") / before - 1).alias("change")).where("change is not null")
    market = returns.groupBy("trade_date").agg(F.avg("change").alias("market"))
    both = returns.join(market, "trade_date")
    found = both.groupBy("stock_symbol").agg(
        F.count(F.lit(1)).alias("days"),
        F.stddev_samp("change").alias("volatility"),
        F.covar_samp("change", "market").alias("together"),
        F.var_samp("market").alias("alone"),
    )
    beta = F.when(F.col("alone") != 0, F.col("together") / F.col("alone"))
    return found.where("days >= 2").select("stock_symbol", "days", "volatility", beta.alias("beta"))
