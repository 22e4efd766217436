SELECT id_pr,
       CASE WHEN id_fg IS NULL OR ts_h IS NULL OR id_ft IS NULL THEN 'null_key'
            WHEN id_ft NOT IN (3, 6) THEN 'other_type'
            WHEN v_metered IS NULL THEN 'no_metered'
            WHEN v_at IS NULL THEN 'null_forecast'
            WHEN capacity IS NULL OR capacity = 0 THEN 'no_capacity'
            ELSE 'scored' END AS outcome,
       count(*) AS n_rows, count(DISTINCT id_fg) AS n_groups
FROM forecasts
LEFT JOIN {{metered_by_group}} USING (id_fg, ts_h)
LEFT JOIN {{capacity_by_group}} USING (id_fg, ts_h)
GROUP BY ALL
