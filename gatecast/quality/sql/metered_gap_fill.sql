WITH readings AS (
    SELECT id_mp, ts_h, v, lead(v) OVER point AS next_v,
           (epoch_us(lead(ts_h) OVER point) - epoch_us(ts_h)) / 3600000000 AS distance
    FROM {{metered_point_hours}}
    WINDOW point AS (PARTITION BY id_mp ORDER BY ts_h)
)
SELECT id_mp, ts_h, v, false AS is_filled FROM readings
UNION ALL
SELECT id_mp, ts_h + to_hours(step), round(v + (next_v - v) * step / distance, 6), true
FROM (SELECT *, unnest(range(1, 7)) AS step FROM readings WHERE distance <= 7)
WHERE step < distance
