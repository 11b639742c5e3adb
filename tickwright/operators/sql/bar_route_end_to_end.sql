WITH named AS (
    SELECT response_id, fetched_at, "metaData"['2. Symbol'] AS symbol, "stockData" AS d FROM intraday_responses
    WHERE "metaData"['2. Symbol'] IS NOT NULL
),
idx AS (SELECT response_id, fetched_at, symbol, d, unnest(range(CAST(len(d) AS BIGINT))) AS i FROM named),
sends AS (
    SELECT symbol AS stock_symbol, timezone('UTC', timezone('America/New_York', d[i + 1]."dateTime")) AS trade_time,
        coalesce(d[i + 1].open, 0.0) AS open_price, coalesce(d[i + 1].high, 0.0) AS high_price,
        coalesce(d[i + 1].low, 0.0) AS low_price, coalesce(d[i + 1].close, 0.0) AS close_price,
        CAST(coalesce(d[i + 1].volume, 0) AS DOUBLE) AS volume, (fetched_at, response_id, i) AS sent
    FROM idx WHERE d[i + 1]."dateTime" IS NOT NULL
),
published AS (
    SELECT stock_symbol, trade_time, arg_max(open_price, sent) AS open_price, arg_max(high_price, sent) AS high_price,
        arg_max(low_price, sent) AS low_price, arg_max(close_price, sent) AS close_price, arg_max(volume, sent) AS volume
    FROM sends GROUP BY stock_symbol, trade_time
),
stored AS (
    SELECT stock_symbol, timezone('UTC', trade_time) AS trade_time, open_price, high_price, low_price, close_price, volume
    FROM bar_history
)
SELECT *, CAST(trade_time AS DATE) AS trade_date FROM (
    SELECT * FROM published
    UNION ALL
    SELECT s.* FROM stored s ANTI JOIN published p ON s.stock_symbol = p.stock_symbol AND s.trade_time = p.trade_time
)
