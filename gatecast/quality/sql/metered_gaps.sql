WITH expected AS (
    SELECT id_mp, TIMESTAMPTZ '2024-03-18 00:00:00+00' + to_hours(unnest(range(504))) AS ts_h
    FROM meter_points
    WHERE id_status IN (1, 2, 4)
), missing AS (
    SELECT *, ts_h - to_hours(row_number() OVER (PARTITION BY id_mp ORDER BY ts_h)) AS gap
    FROM expected ANTI JOIN {{metered_point_hours}} USING (id_mp, ts_h)
)
SELECT id_mp, min(ts_h) AS first_hour, max(ts_h) AS last_hour, count(*) AS n_hours
FROM missing
GROUP BY id_mp, gap
