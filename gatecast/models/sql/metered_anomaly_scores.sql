WITH readings AS (
    SELECT *, hour(timezone('UTC', ts_h)) AS hour_of_day,
           ts_h < TIMESTAMPTZ '2024-04-01 00:00:00+00' AS trains
    FROM {{metered_point_hours}}
), usual AS (
    SELECT id_mp, hour_of_day, median(v) AS usual_kwh, greatest(mad(v), 1) AS mad_kwh
    FROM readings
    WHERE trains
    GROUP BY ALL
    HAVING count(*) >= 7
)
SELECT id_mp, ts_h, v, usual_kwh, mad_kwh, abs(v - usual_kwh) / mad_kwh AS score
FROM readings JOIN usual USING (id_mp, hour_of_day)
WHERE NOT trains AND score > 10
