WITH named AS (
    SELECT response_id, fetched_at, "metaData"['2. Symbol'] AS symbol, "stockData" AS d FROM intraday_responses
    WHERE "metaData"['2. Symbol'] IS NOT NULL
),
idx AS (SELECT response_id, fetched_at, symbol, d, unnest(range(CAST(len(d) AS BIGINT))) AS i FROM named),
sends AS (
    SELECT response_id, fetched_at, CAST(i AS INTEGER) AS position, symbol,
        timezone('UTC', timezone('America/New_York', d[i + 1]."dateTime")) AS "dateTime",
        d[i + 1].open AS open, d[i + 1].high AS high, d[i + 1].low AS low, d[i + 1].close AS close, d[i + 1].volume AS volume
    FROM idx WHERE d[i + 1]."dateTime" IS NOT NULL
),
compared AS (
    SELECT *, row_number() OVER w AS send, lag(open) OVER w AS o, lag(high) OVER w AS h, lag(low) OVER w AS l,
        lag(close) OVER w AS c, lag(volume) OVER w AS v
    FROM sends WINDOW w AS (PARTITION BY symbol, "dateTime" ORDER BY fetched_at, response_id, position)
)
SELECT response_id, position, symbol, "dateTime", open, high, low, close, volume,
    CASE WHEN send = 1 THEN 'new' ELSE 'changed' END AS change
FROM compared
WHERE send = 1 OR open IS DISTINCT FROM o OR high IS DISTINCT FROM h OR low IS DISTINCT FROM l
    OR close IS DISTINCT FROM c OR volume IS DISTINCT FROM v
