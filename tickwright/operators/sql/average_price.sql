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
)
SELECT symbol,
       CAST(floor(epoch(trade_time) / 30) * 30 + 30 AS BIGINT) AS "timestamp",
       CAST(sum(CAST(price AS DECIMAL(24,6))) AS DOUBLE) / count(*) AS average
FROM ticks GROUP BY 1, 2
