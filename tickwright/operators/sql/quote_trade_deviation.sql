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
timed AS (
    SELECT response_id, position, symbol, price,
        CASE WHEN regexp_full_match(localDateTime, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2})?')
             THEN timezone('America/New_York', try_strptime(localDateTime, ['%Y-%m-%dT%H:%M:%S', '%Y-%m-%dT%H:%M'])) END AS t
    FROM quotes WHERE price IS NOT NULL
),
asked AS (SELECT response_id, position, symbol, price, timezone('UTC', t) AS quote_time FROM timed WHERE t IS NOT NULL),
last_trades AS (
    SELECT a.response_id, a.position, arg_max(k.price, (k.trade_time, k."partition", k."offset", k.position)) AS trade_price,
        max(k.trade_time) AS trade_time
    FROM asked a JOIN ticks k ON a.symbol = k.symbol AND k.trade_time <= a.quote_time
    GROUP BY a.response_id, a.position
)
SELECT a.response_id, a.position, a.symbol, a.price, a.quote_time, l.trade_price, l.trade_time,
    CAST(epoch(a.quote_time) - epoch(l.trade_time) AS BIGINT) AS age_seconds,
    CASE WHEN l.trade_price <> 0 THEN 100 * (a.price - l.trade_price) / l.trade_price END AS deviation_percent
FROM asked a LEFT JOIN last_trades l ON a.response_id = l.response_id AND a.position = l.position
