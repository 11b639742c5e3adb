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
),
valid AS (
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
),
kept AS (
    SELECT t.* FROM ticks t SEMI JOIN intervals i
      ON t.symbol = i.symbol AND t.trade_time >= timezone('UTC', i."start")
     AND (i."end" IS NULL OR t.trade_time < timezone('UTC', i."end"))
),
avgs AS (
    SELECT symbol, CAST(floor(epoch(trade_time) / 30) * 30 + 30 AS DOUBLE) AS x,
           CAST(sum(CAST(price AS DECIMAL(24,6))) AS DOUBLE) / count(*) AS y
    FROM kept GROUP BY 1, 2
),
since_points AS (
    SELECT p.symbol, p.x, p.y, p.x AS o FROM avgs p JOIN watchlist w ON p.symbol = w.symbol
    WHERE p.x >= epoch(w.since)
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY o DESC) AS rn FROM since_points),
series AS (
    SELECT symbol, list(struct_pack(x := x, y := y,
        label := strftime(make_timestamp(CAST(floor(x) AS BIGINT) * 1000000), '%H:%M:%S')) ORDER BY o) AS "values"
    FROM ranked WHERE rn <= 100 GROUP BY symbol
)
SELECT w.symbol AS key, coalesce(s."values", []) AS "values"
FROM watchlist w LEFT JOIN series s ON w.symbol = s.symbol
