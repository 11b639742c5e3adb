WITH recs AS (
    SELECT any_value(key) AS key, any_value(value) AS value, any_value(topic) AS topic,
           "partition", "offset", any_value("timestamp") AS ts
    FROM bar_records GROUP BY "partition", "offset"
)
SELECT 'average-stock-price' AS channel, value AS message, "partition", "offset" FROM recs WHERE value IS NOT NULL
