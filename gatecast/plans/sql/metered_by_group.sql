SELECT id_fg, ts_h, sum(v) AS v_metered
FROM {{active_readings}}
GROUP BY ALL
