WITH runs AS (
    SELECT id_mp, min(ts_h) AS first_hour, max(ts_h) AS last_hour, count(*) AS n_hours, v
    FROM (
        SELECT *, ts_h - to_hours(row_number() OVER (
                   PARTITION BY id_mp, v, epoch_us(ts_h) % 3600000000 ORDER BY ts_h
               )) AS run
        FROM {{metered_point_hours}}
    )
    GROUP BY id_mp, v, run
)
SELECT *, EXISTS (
           FROM {{capacity_hourly}} WHERE id_mp = runs.id_mp AND ts_h = first_hour AND capacity = v
       ) AS at_capacity
FROM runs
WHERE v > 0 AND n_hours >= 6
