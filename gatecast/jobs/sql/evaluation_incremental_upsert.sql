WITH loaded AS (
    SELECT id_fg, ts_h,
           CASE WHEN last_m < '2024-03-28 00:00:00+00' THEN 1
                WHEN last_m < '2024-04-04 00:00:00+00' THEN 2
                ELSE 3 END AS load_no
    FROM {{active_readings}}
)
FROM {{forecast_evaluation}}
JOIN (
    SELECT id_fg, ts_h, min(load_no) AS first_load, max(load_no) AS last_load
    FROM loaded
    GROUP BY ALL
) USING (id_fg, ts_h)
