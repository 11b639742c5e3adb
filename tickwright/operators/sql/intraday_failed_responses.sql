SELECT response_id, timezone('UTC', fetched_at) AS fetched_at,
    CASE WHEN "metaData"['2. Symbol'] IS NULL THEN 'no_symbol' ELSE 'no_data' END AS reason,
    "metaData"['Note'] AS note
FROM intraday_responses
WHERE "metaData"['2. Symbol'] IS NULL OR "stockData" IS NULL OR len("stockData") = 0
