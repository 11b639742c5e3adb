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
ranked AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY seq DESC) AS rn FROM points)
SELECT symbol, list(struct_pack(seq := seq, x := x, y := y) ORDER BY seq) AS "values"
FROM ranked WHERE rn <= 100 GROUP BY symbol
