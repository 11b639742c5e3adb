WITH env AS (
    SELECT seq, CASE WHEN json_valid(message) THEN message::JSON END AS j FROM envelope_messages
),
inner_text AS (
    SELECT seq, j ->> '$.value' AS v FROM env WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.value') = 'VARCHAR'
),
decoded AS (SELECT seq, CASE WHEN json_valid(v) THEN v::JSON END AS j FROM inner_text),
points AS (
    SELECT j ->> '$.symbol' AS symbol, CAST(j ->> '$.timestamp' AS DOUBLE) AS x,
           CAST(j ->> '$.average' AS DOUBLE) AS y, seq
    FROM decoded
    WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.symbol') = 'VARCHAR'
      AND json_type(j, '$.timestamp') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') AND json_type(j, '$.average') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT')
)
SELECT * FROM points
