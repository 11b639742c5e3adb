"""Market price data jobs on Spark: decode landed tick, bar and quote feeds,
set malformed records aside, follow a changing watchlist, compute chart
averages and bars, keep a minute-bar history where the latest send wins, and
publish bounded chart series. The same transforms serve batch and streaming."""

__version__ = "0.1.0"
