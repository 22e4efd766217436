WITH sent AS (
    SELECT *, (ts_h AT TIME ZONE 'UTC')::DATE AS sent_day FROM {{day_ahead_values}} WHERE id_ft = 3
), choices AS (
    SELECT DISTINCT id_fg, sent_day AS utc_day,
           (sent_day - 1)::TIMESTAMP AT TIME ZONE 'UTC' AS cutoff
    FROM sent
), known AS (
    SELECT id_fg, utc_day, ts_h, sum(v) AS v_metered
    FROM choices JOIN {{active_readings}} USING (id_fg)
    WHERE last_m < cutoff AND ts_h < cutoff AND ts_h >= cutoff - to_hours(168)
    GROUP BY ALL
), candidates AS (
    SELECT id_fg, utc_day, id_pr, avg(abs(v_at - v_metered)) AS known_mae
    FROM known JOIN sent USING (id_fg, ts_h)
    WHERE (id_fg, id_pr, utc_day) IN (SELECT (id_fg, id_pr, sent_day) FROM sent)
    GROUP BY ALL
    HAVING count(*) >= 24
), hindsight AS (
    SELECT id_fg, (ts_h AT TIME ZONE 'UTC')::DATE AS utc_day, id_pr, count(*) AS n,
           avg(abs(error_kwh)) AS mae
    FROM {{day_ahead_pairs}}
    WHERE id_ft = 3
    GROUP BY ALL
)
SELECT id_fg, utc_day, count(*) OVER choice AS n_candidates, id_pr, known_mae,
       coalesce(n, 0) AS n_hours, mae, min(mae) OVER choice AS best_mae
FROM candidates LEFT JOIN hindsight USING (id_fg, utc_day, id_pr)
WINDOW choice AS (PARTITION BY id_fg, utc_day)
QUALIFY row_number() OVER (choice ORDER BY round(known_mae, 6), id_pr) = 1
