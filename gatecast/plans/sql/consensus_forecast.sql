SELECT id_fg, ts_h, count(*) AS n_providers, avg(v_at) AS mean_kwh, median(v_at) AS median_kwh,
       max(v_at) - min(v_at) AS spread_kwh
FROM {{day_ahead_values}}
WHERE id_ft = 3
GROUP BY ALL
