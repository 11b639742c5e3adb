WITH named AS (
    SELECT response_id, "metaData"['2. Symbol'] AS symbol, "stockData" AS d FROM intraday_responses
    WHERE "metaData"['2. Symbol'] IS NOT NULL
),
idx AS (SELECT response_id, symbol, d, unnest(range(CAST(len(d) AS BIGINT))) AS i FROM named)
SELECT response_id, CAST(i AS INTEGER) AS position, symbol,
    timezone('UTC', timezone('America/New_York', d[i + 1]."dateTime")) AS "dateTime",
    d[i + 1].open AS open, d[i + 1].high AS high, d[i + 1].low AS low, d[i + 1].close AS close,
    0.0 AS "adjustedClose", d[i + 1].volume AS volume, 0.0 AS "dividendAmount", 0.0 AS "splitCoefficient"
FROM idx
