SELECT id_fg, ts + to_hours(hour_index) AS ts_h,
       coalesce(sum(v), 0) AS grid_limit, max(m) AS modified
FROM {{planned_slots}}
WHERE id_mt = 10 AND id_mp >= 0 AND id_fg IS NOT NULL AND ts IS NOT NULL
GROUP BY ALL
