SELECT id_fg, ts_h, count(*) AS n_points, sum(capacity) AS capacity,
       sum(capacity * availability / 100) AS available_kw,
       sum(capacity * availability) / sum(capacity) AS weighted_pct
FROM (
    SELECT id_fg, id_mp, ts + to_hours(hour_index) AS ts_h, avg(v) AS availability
    FROM {{planned_slots}}
    WHERE id_mt = 9 AND v IS NOT NULL
    GROUP BY ALL
)
JOIN {{capacity_hourly}} USING (id_fg, id_mp, ts_h)
WHERE capacity > 0
GROUP BY ALL
