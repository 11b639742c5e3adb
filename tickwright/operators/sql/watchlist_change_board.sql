WITH board AS (
    WITH recs AS (
        SELECT "partition", "offset", any_value(value) AS value
        FROM tick_records GROUP BY "partition", "offset"
    ),
    arrays AS (
        SELECT "partition", "offset", value::JSON AS j FROM recs
        WHERE value IS NOT NULL AND json_valid(value) AND json_type(value::JSON) = 'ARRAY'
    ),
    idx AS (
        SELECT "partition", "offset", j, unnest(range(CAST(json_array_length(j) AS BIGINT))) AS i FROM arrays
    ),
    elems AS (
        SELECT "partition", "offset", CAST(i AS INTEGER) AS position,
               json_extract(j, '$[' || i || ']') AS e
        FROM idx
    ),
    fields AS (
        SELECT "partition", "offset", position,
            CASE WHEN json_type(e) = 'OBJECT' AND json_type(e, '$.StockSymbol') = 'VARCHAR'
                 THEN e ->> '$.StockSymbol' END AS sym,
            CASE WHEN json_type(e) <> 'OBJECT' THEN NULL
                 WHEN json_type(e, '$.LastTradePrice') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') THEN CAST(e ->> '$.LastTradePrice' AS DOUBLE)
                 WHEN json_type(e, '$.LastTradePrice') = 'VARCHAR'
                      AND regexp_full_match(e ->> '$.LastTradePrice', '-?([0-9]{1,3}(,[0-9]{3})+|[0-9]+)([.][0-9]+)?')
                 THEN CAST(replace(e ->> '$.LastTradePrice', ',', '') AS DOUBLE) END AS price,
            CASE WHEN json_type(e) = 'OBJECT' AND json_type(e, '$.LastTradeDateTime') = 'VARCHAR'
                      AND regexp_full_match(e ->> '$.LastTradeDateTime', '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2})?Z')
                 THEN try_strptime(e ->> '$.LastTradeDateTime', ['%Y-%m-%dT%H:%MZ', '%Y-%m-%dT%H:%M:%SZ']) END AS trade_time
        FROM elems
    ),
    ticks AS (
        SELECT sym AS symbol, price, trade_time, "partition", "offset", position
        FROM fields
        WHERE sym IS NOT NULL AND sym <> '' AND price IS NOT NULL AND trade_time IS NOT NULL
    )
    SELECT symbol, arg_max(price, (trade_time, "partition", "offset", position)) AS last_price,
           max(trade_time) AS last_trade_time, count(*) AS ticks
    FROM ticks GROUP BY symbol
),
history AS (
    WITH recs AS (
        SELECT "partition", "offset", any_value(key) AS key, any_value(value) AS value,
               any_value(topic) AS topic, any_value("timestamp") AS ts
        FROM bar_records GROUP BY "partition", "offset"
    ),
    parsed AS (
        SELECT *, CASE WHEN value IS NOT NULL AND json_valid(value) THEN value::JSON END AS j FROM recs
    ),
    classified AS (
        SELECT *,
            CASE WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'malformed'
                 WHEN coalesce(json_type(j, '$.dateTime') NOT IN ('NULL','BIGINT','UBIGINT','DOUBLE','HUGEINT'), false) OR coalesce(json_type(j, '$.open') NOT IN ('NULL','BIGINT','UBIGINT','DOUBLE','HUGEINT'), false) OR coalesce(json_type(j, '$.high') NOT IN ('NULL','BIGINT','UBIGINT','DOUBLE','HUGEINT'), false) OR coalesce(json_type(j, '$.low') NOT IN ('NULL','BIGINT','UBIGINT','DOUBLE','HUGEINT'), false) OR coalesce(json_type(j, '$.close') NOT IN ('NULL','BIGINT','UBIGINT','DOUBLE','HUGEINT'), false) OR coalesce(json_type(j, '$.adjustedClose') NOT IN ('NULL','BIGINT','UBIGINT','DOUBLE','HUGEINT'), false) OR coalesce(json_type(j, '$.volume') NOT IN ('NULL','BIGINT','UBIGINT','DOUBLE','HUGEINT'), false) THEN 'malformed'
                 WHEN len(list_filter(json_keys(j), lambda k: k NOT IN ('dateTime', 'open', 'high', 'low', 'close', 'adjustedClose', 'volume'))) > 0 THEN 'unknown_field'
                 WHEN coalesce(json_type(j, '$.dateTime'), 'NULL') = 'NULL' THEN 'missing_time'
                 WHEN key IS NULL THEN 'missing_symbol' END AS reason
        FROM parsed
    ),
    bars AS (
        SELECT key AS stock_symbol,
            make_timestamp(CAST(trunc(CAST(j ->> '$.dateTime' AS DOUBLE)) AS BIGINT) * 1000) AS trade_time,
            coalesce(CASE WHEN json_type(j, '$.open') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') THEN CAST(j ->> '$.open' AS DOUBLE) END, 0.0) AS open_price, coalesce(CASE WHEN json_type(j, '$.high') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') THEN CAST(j ->> '$.high' AS DOUBLE) END, 0.0) AS high_price,
            coalesce(CASE WHEN json_type(j, '$.low') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') THEN CAST(j ->> '$.low' AS DOUBLE) END, 0.0) AS low_price, coalesce(CASE WHEN json_type(j, '$.close') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') THEN CAST(j ->> '$.close' AS DOUBLE) END, 0.0) AS close_price,
            trunc(coalesce(CASE WHEN json_type(j, '$.volume') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') THEN CAST(j ->> '$.volume' AS DOUBLE) END, 0.0)) AS volume,
            "offset" AS seq, "partition"
        FROM classified WHERE reason IS NULL
    ),
    latest AS (
        SELECT stock_symbol, trade_time,
            arg_max(open_price, (seq, "partition")) AS open_price, arg_max(high_price, (seq, "partition")) AS high_price,
            arg_max(low_price, (seq, "partition")) AS low_price, arg_max(close_price, (seq, "partition")) AS close_price,
            arg_max(volume, (seq, "partition")) AS volume, max(seq) AS seq
        FROM bars GROUP BY stock_symbol, trade_time
    ),
    merged AS (
        SELECT stock_symbol, timezone('UTC', trade_time) AS trade_time, open_price, high_price, low_price, close_price,
               volume, seq, -1 AS p FROM bar_history
        UNION ALL SELECT stock_symbol, trade_time, open_price, high_price, low_price, close_price, volume, seq, "partition"
        FROM bars
    )
    SELECT stock_symbol, trade_time,
        arg_max(open_price, (seq, p)) AS open_price, arg_max(high_price, (seq, p)) AS high_price,
        arg_max(low_price, (seq, p)) AS low_price, arg_max(close_price, (seq, p)) AS close_price,
        arg_max(volume, (seq, p)) AS volume, max(seq) AS seq, CAST(trade_time AS DATE) AS trade_date
    FROM merged GROUP BY stock_symbol, trade_time
),
watched AS (
    WITH valid AS (
        SELECT seq, symbol, op, command_time FROM watch_commands
        WHERE symbol IS NOT NULL AND symbol <> '' AND op IN ('add', 'remove')
    ),
    prev AS (
        SELECT *, lag(op) OVER (PARTITION BY symbol ORDER BY seq) AS prev_op FROM valid
    ),
    effective AS (
        SELECT * FROM prev
        WHERE (op = 'add' AND (prev_op IS NULL OR prev_op = 'remove')) OR (op = 'remove' AND prev_op = 'add')
    ),
    paired AS (
        SELECT *, lead(seq) OVER (PARTITION BY symbol ORDER BY seq) AS next_seq,
                  lead(command_time) OVER (PARTITION BY symbol ORDER BY seq) AS next_time
        FROM effective
    ),
    intervals AS (
        SELECT symbol, command_time AS "start", next_time AS "end", seq AS start_seq, next_seq AS end_seq
        FROM paired WHERE op = 'add'
    ),
    watchlist AS (
        SELECT symbol, "start" AS since FROM intervals WHERE end_seq IS NULL
    )
    SELECT symbol, timezone('UTC', since) AS since FROM watchlist
),
closes AS (
    SELECT b.symbol, arg_max(h.close_price, h.trade_time) AS previous_close
    FROM board b JOIN history h ON h.stock_symbol = b.symbol
    WHERE h.trade_date < CAST(b.last_trade_time AS DATE) AND h.close_price <> 0
    GROUP BY b.symbol
)
SELECT w.symbol, b.last_price, b.last_trade_time AS last_time, c.previous_close,
       b.last_price - c.previous_close AS change,
       100 * (b.last_price - c.previous_close) / c.previous_close AS change_percent
FROM watched w LEFT JOIN board b ON b.symbol = w.symbol LEFT JOIN closes c ON c.symbol = w.symbol
