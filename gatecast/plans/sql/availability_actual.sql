SELECT id_fg, ts + to_hours(hour_index) AS ts_h, avg(v) AS v_av
FROM {{planned_slots}}
WHERE id_mt = 9 AND id_fg IS NOT NULL AND ts IS NOT NULL AND v IS NOT NULL
GROUP BY ALL
