WITH limits AS (
    SELECT id_mp, ts + to_hours(hour_index) AS ts_h, doc_id, sum(v) AS grid_limit
    FROM {{planned_slots}}
    WHERE id_mt = 10
    GROUP BY ALL
    HAVING count(v) = count(*)
), breaches AS (
    SELECT id_mp, ts_h, max(v) - max(grid_limit) AS excess,
           lag(ts_h) OVER (PARTITION BY id_mp ORDER BY ts_h) AS previous
    FROM {{metered_readings}} JOIN limits USING (id_mp, ts_h)
    GROUP BY id_mp, ts_h
    HAVING excess > 5
)
SELECT id_mp, min(ts_h) AS first_hour, max(ts_h) AS last_hour, count(*) AS n_breaches,
       sum(excess) AS excess_kwh
FROM (
    SELECT *, count(*) FILTER (ts_h > previous + to_hours(3))
                  OVER (PARTITION BY id_mp ORDER BY ts_h) AS alert
    FROM breaches
)
GROUP BY id_mp, alert
