SELECT id_fg, id_mp, ts + to_hours(hour_index) AS ts_h, max(v) AS capacity
FROM {{raw_slots}}
WHERE id_mt = 16 AND id_mp >= 0 AND id_fg IS NOT NULL AND ts IS NOT NULL AND gr IS NOT NULL
GROUP BY ALL
