SELECT id_fg, id_pr, id_ft, timezone('UTC', ts_h)::DATE AS utc_day, count(*) AS n_hours,
       sum(v_at) AS forecast_kwh, sum(v_metered) AS metered_kwh,
       sum(abs(error_kwh)) AS abs_error_kwh
FROM {{day_ahead_pairs}}
WHERE id_ft IN (3, 6)
GROUP BY ALL
