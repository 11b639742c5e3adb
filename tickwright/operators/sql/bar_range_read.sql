WITH busiest AS (
    SELECT stock_symbol FROM bar_history GROUP BY 1 ORDER BY count(*) DESC, stock_symbol LIMIT 1
),
rows AS (
    SELECT h.* FROM bar_history h JOIN busiest b USING (stock_symbol)
    WHERE h.trade_time >= TIMESTAMPTZ '2026-02-09 00:00:00+00' AND h.trade_time < TIMESTAMPTZ '2026-02-21 00:00:00+00'
)
SELECT stock_symbol, timezone('UTC', trade_time) AS trade_time, open_price, high_price, low_price, close_price, volume,
       seq, trade_date, CAST(row_number() OVER (ORDER BY trade_time) AS INTEGER) AS position
FROM rows
