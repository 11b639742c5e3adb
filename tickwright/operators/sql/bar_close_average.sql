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
)
SELECT stock_symbol AS symbol, CAST(floor(epoch(trade_time) / 300) * 300 + 300 AS BIGINT) AS "timestamp",
       CAST(sum(CAST(close_price AS DECIMAL(28,8))) AS DOUBLE) / count(*) AS average, count(*) AS bars
FROM latest GROUP BY 1, 2
