WITH valid AS (
    SELECT seq, symbol, op, command_time FROM watch_commands
    WHERE symbol IS NOT NULL AND symbol <> '' AND op IN ('add', 'remove')
),
prev AS (
    SELECT *, lag(op) OVER (PARTITION BY symbol ORDER BY seq) AS prev_op FROM valid
),
effective AS (
    SELECT * FROM prev
    WHERE (op = 'add' AND (prev_op IS NULL OR prev_op = 'remove')) OR (op = 'remove' AND prev_op = 'add')
),
paired AS (
    SELECT *, lead(seq) OVER (PARTITION BY symbol ORDER BY seq) AS next_seq,
              lead(command_time) OVER (PARTITION BY symbol ORDER BY seq) AS next_time
    FROM effective
),
intervals AS (
    SELECT symbol, command_time AS "start", next_time AS "end", seq AS start_seq, next_seq AS end_seq
    FROM paired WHERE op = 'add'
),
watchlist AS (
    SELECT symbol, "start" AS since FROM intervals WHERE end_seq IS NULL
)
SELECT symbol, timezone('UTC', "start") AS "start", timezone('UTC', "end") AS "end", start_seq, end_seq FROM intervals
