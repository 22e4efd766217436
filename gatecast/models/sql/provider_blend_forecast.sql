WITH weights AS (
    SELECT id_fg, id_pr, 1 / (1 + avg(error_kwh * error_kwh)) AS weight
    FROM {{day_ahead_pairs}}
    WHERE id_ft = 3 AND ts_h < TIMESTAMPTZ '2024-04-01 00:00:00+00'
    GROUP BY ALL
    HAVING count(*) >= 24
)
SELECT id_fg, ts_h, count(*) AS n_providers, sum(v_at * weight) / sum(weight) AS blend_kwh,
       v_metered
FROM {{day_ahead_values}}
JOIN weights USING (id_fg, id_pr)
LEFT JOIN {{metered_by_group}} USING (id_fg, ts_h)
WHERE id_ft = 3 AND ts_h >= TIMESTAMPTZ '2024-04-01 00:00:00+00'
GROUP BY ALL
