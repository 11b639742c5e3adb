SELECT stock_symbol, trade_date,
       arg_min(open_price, trade_time) AS open, max(high_price) AS high, min(low_price) AS low,
       arg_max(close_price, trade_time) AS close, sum(volume) AS volume, count(*) AS bars
FROM bar_history GROUP BY 1, 2
