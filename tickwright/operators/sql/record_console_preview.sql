WITH recs AS (
    SELECT any_value(key) AS key, any_value(value) AS value, any_value(topic) AS topic,
           "partition", "offset", any_value("timestamp") AS ts
    FROM tick_records GROUP BY "partition", "offset"
)
SELECT CAST(row_number() OVER (ORDER BY "partition", "offset") AS INTEGER) AS position, key, value, "partition", "offset"
FROM recs ORDER BY "partition", "offset" LIMIT 10
