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
xs AS (SELECT DISTINCT symbol, x FROM points),
prev AS (SELECT symbol, x, lag(x) OVER (PARTITION BY symbol ORDER BY x) AS px FROM xs)
SELECT symbol, px AS gap_start, x AS gap_end, x - px AS seconds FROM prev WHERE x - px > 3600
