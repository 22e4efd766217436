SELECT id_fg, id_pr, count(*) AS n_rows,
       avg(abs(v_at - v_metered)) AS mae_raw,
       avg(abs(adjusted_at - v_metered)) AS mae_adjusted,
       avg(abs(least(adjusted_at, grid_limit) - v_metered)) AS mae_capped,
       avg(abs(least(v_at * coalesce(actual.v_av, 100) / 100, grid_limit) - v_metered))
           AS mae_hindsight
FROM (SELECT DISTINCT * FROM {{forecast_adjust}})
JOIN {{metered_by_group}} USING (id_fg, ts_h)
LEFT JOIN {{grid_limit_hourly}} USING (id_fg, ts_h)
LEFT JOIN {{availability_actual}} actual USING (id_fg, ts_h)
WHERE id_ft = 3 AND id_pr IS NOT NULL AND v_at IS NOT NULL
GROUP BY ALL
