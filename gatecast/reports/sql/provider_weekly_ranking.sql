WITH weeks AS (
    SELECT id_fg, date_trunc('week', timezone('UTC', ts_h))::DATE AS week_start, id_pr,
           count(*) AS n_hours, sum(abs(error_kwh)) / count(*) AS mae
    FROM {{day_ahead_pairs}}
    WHERE id_ft = 3
    GROUP BY ALL
    HAVING n_hours >= 24
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY id_fg, week_start ORDER BY mae)::INT AS place FROM weeks
)
SELECT ranked.*, previous_place
FROM ranked
LEFT JOIN (SELECT id_fg, id_pr, week_start + 7 AS week_start, place AS previous_place FROM ranked)
    USING (id_fg, id_pr, week_start)
