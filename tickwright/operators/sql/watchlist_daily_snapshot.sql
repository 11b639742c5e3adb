WITH valid AS (
    SELECT seq, symbol, op, command_time FROM watch_commands
    WHERE symbol IS NOT NULL AND symbol <> '' AND op IN ('add', 'remove')
),
span AS (
    SELECT CAST(timezone('UTC', min(command_time)) AS DATE) AS first_day,
           CAST(timezone('UTC', max(command_time)) AS DATE) AS last_day FROM watch_commands
),
days AS (SELECT CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS d FROM span),
applied AS (
    SELECT days.d, v.* FROM days JOIN valid v ON timezone('UTC', v.command_time) < days.d + INTERVAL 1 DAY
),
last AS (
    SELECT d, symbol, arg_max(op, seq) AS last_op, max(seq) FILTER (WHERE op = 'remove') AS last_remove
    FROM applied GROUP BY d, symbol
)
SELECT a.d AS snapshot_date, a.symbol, timezone('UTC', arg_min(a.command_time, a.seq)) AS since
FROM applied a JOIN last l ON a.d = l.d AND a.symbol = l.symbol
WHERE l.last_op = 'add' AND a.op = 'add' AND (l.last_remove IS NULL OR a.seq > l.last_remove)
GROUP BY a.d, a.symbol
