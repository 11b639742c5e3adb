WITH decoded AS (
    SELECT seq, CASE WHEN json_valid(message) THEN message::JSON END AS j FROM channel_messages
    WHERE channel = 'average-stock-price'
),
points AS (
    SELECT j ->> '$.symbol' AS symbol, CAST(j ->> '$.timestamp' AS DOUBLE) AS x,
           CAST(j ->> '$.average' AS DOUBLE) AS y, seq
    FROM decoded
    WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.symbol') = 'VARCHAR'
      AND json_type(j, '$.timestamp') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') AND json_type(j, '$.average') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT')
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
since_points AS (
    SELECT p.symbol, p.x, p.y, p.seq AS o FROM points p JOIN watchlist w ON p.symbol = w.symbol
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
