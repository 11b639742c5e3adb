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
)
SELECT q.response_id, q.position, q.symbol, q.price, q.volume, q.localDateTime, timezone('UTC', q.fetched_at) AS fetched_at
FROM quotes q SEMI JOIN intervals i
  ON q.symbol = i.symbol AND q.fetched_at >= i."start" AND (i."end" IS NULL OR q.fetched_at < i."end")
