SELECT any_value(key) AS key, any_value(value) AS value, topic, "partition", "offset",
       timezone('UTC', any_value("timestamp")) AS "timestamp"
FROM bar_records GROUP BY topic, "partition", "offset"
