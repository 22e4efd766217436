SELECT id_fg, ts_h, sum(v) AS v_metered, count(*) AS n_values, max(last_m) AS last_m
FROM {{active_readings}}
GROUP BY ALL
