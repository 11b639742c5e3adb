SELECT stock_symbol, count(*) AS bars,
       timezone('UTC', min(trade_time)) AS first_time, timezone('UTC', max(trade_time)) AS last_time,
       count(DISTINCT trade_date) AS days, count(*) FILTER (WHERE volume = 0.0) AS zero_volume_bars
FROM bar_history GROUP BY 1
