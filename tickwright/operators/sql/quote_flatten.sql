WITH arrays AS (
    SELECT response_id, symbols, body::JSON AS j FROM quote_responses
    WHERE body IS NOT NULL AND json_valid(body) AND json_type(body::JSON) = 'ARRAY'
),
idx AS (SELECT response_id, symbols, j, unnest(range(CAST(json_array_length(j) AS BIGINT))) AS i FROM arrays),
elems AS (SELECT response_id, symbols, CAST(i AS INTEGER) AS position, json_extract(j, '$[' || i || ']') AS e FROM idx)
SELECT response_id, position, e ->> '$.symbol' AS symbol,
    CASE WHEN json_type(e, '$.price') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') THEN CAST(e ->> '$.price' AS DOUBLE) END AS price,
    CASE WHEN json_type(e, '$.volume') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') AND CAST(e ->> '$.volume' AS DOUBLE) = floor(CAST(e ->> '$.volume' AS DOUBLE))
         THEN CAST(CAST(e ->> '$.volume' AS DOUBLE) AS BIGINT) END AS volume,
    CASE WHEN json_type(e, '$.localDateTime') = 'VARCHAR' THEN e ->> '$.localDateTime' END AS localDateTime
FROM elems
WHERE json_type(e) = 'OBJECT' AND json_type(e, '$.symbol') = 'VARCHAR' AND list_contains(symbols, e ->> '$.symbol')
