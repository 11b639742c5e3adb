WITH qarrays AS (
    SELECT response_id, fetched_at, symbols, body::JSON AS j FROM quote_responses
    WHERE body IS NOT NULL AND json_valid(body) AND json_type(body::JSON) = 'ARRAY'
),
qidx AS (SELECT response_id, fetched_at, symbols, j, unnest(range(CAST(json_array_length(j) AS BIGINT))) AS i FROM qarrays),
qelems AS (SELECT response_id, fetched_at, symbols, CAST(i AS INTEGER) AS position, json_extract(j, '$[' || i || ']') AS e FROM qidx),
quotes AS (
SELECT response_id, fetched_at, position, e ->> '$.symbol' AS symbol,
    CASE WHEN json_type(e, '$.price') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') THEN CAST(e ->> '$.price' AS DOUBLE) END AS price,
    CASE WHEN json_type(e, '$.volume') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') AND CAST(e ->> '$.volume' AS DOUBLE) = floor(CAST(e ->> '$.volume' AS DOUBLE))
         THEN CAST(CAST(e ->> '$.volume' AS DOUBLE) AS BIGINT) END AS volume,
    CASE WHEN json_type(e, '$.localDateTime') = 'VARCHAR' THEN e ->> '$.localDateTime' END AS localDateTime
FROM qelems
WHERE json_type(e) = 'OBJECT' AND json_type(e, '$.symbol') = 'VARCHAR' AND list_contains(symbols, e ->> '$.symbol')
),
timed AS (
    SELECT symbol, price,
        CASE WHEN regexp_full_match(localDateTime, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2})?')
             THEN timezone('America/New_York', try_strptime(localDateTime, ['%Y-%m-%dT%H:%M:%S', '%Y-%m-%dT%H:%M'])) END AS t
    FROM quotes WHERE price IS NOT NULL
),
ticks AS (
    SELECT symbol, price, date_trunc('minute', timezone('UTC', t)) AS trade_time FROM timed
    WHERE t IS NOT NULL AND symbol <> ''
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
    SELECT symbol, CAST(floor(epoch(trade_time) / 60) * 60 + 60 AS DOUBLE) AS x,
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
