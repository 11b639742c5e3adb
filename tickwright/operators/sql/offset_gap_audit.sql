WITH offs AS (
    SELECT DISTINCT topic, "partition", "offset" FROM (
        SELECT topic, "partition", "offset" FROM tick_records
        UNION ALL SELECT topic, "partition", "offset" FROM bar_records)
),
prev AS (SELECT *, lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS p FROM offs)
SELECT topic, "partition", p + 1 AS first_missing, "offset" - 1 AS last_missing, "offset" - p - 1 AS missing
FROM prev WHERE "offset" - p > 1
