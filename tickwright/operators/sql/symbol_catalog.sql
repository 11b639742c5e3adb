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
bar_recs AS (
    SELECT "partition", "offset", any_value(key) AS key, any_value(value) AS value,
           any_value(topic) AS topic, any_value("timestamp") AS ts
    FROM bar_records GROUP BY "partition", "offset"
),
parsed AS (
    SELECT *, CASE WHEN value IS NOT NULL AND json_valid(value) THEN value::JSON END AS j FROM bar_recs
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
qarrays AS (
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
seen AS (
    SELECT symbol, trade_time AS t, 1 AS tk, 0 AS bs, 0 AS qt FROM ticks
    UNION ALL SELECT stock_symbol, trade_time, 0, 1, 0 FROM bars
    UNION ALL SELECT symbol, timezone('UTC', fetched_at), 0, 0, 1 FROM quotes
)
SELECT symbol, CAST(sum(tk) AS BIGINT) AS ticks, CAST(sum(bs) AS BIGINT) AS bar_sends, CAST(sum(qt) AS BIGINT) AS quotes,
       min(t) AS first_seen, max(t) AS last_seen
FROM seen GROUP BY symbol
