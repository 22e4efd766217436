SELECT id_fg, id_pr, count(*) AS n_hours, avg(abs(error_kwh)) AS mae_provider,
       avg(abs(naive - v_metered)) AS mae_naive, mae_provider / nullif(mae_naive, 0) AS mae_ratio
FROM {{day_ahead_pairs}}
JOIN (SELECT id_fg, ts_h + to_hours(48) AS ts_h, v_metered AS naive FROM {{metered_by_group}})
    USING (id_fg, ts_h)
WHERE id_ft = 3
GROUP BY id_fg, id_pr
