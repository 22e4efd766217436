WITH curtailed AS (
    SELECT id_fg, id_pr, ts_h, v_at - grid_limit AS excess,
           ts_h - to_hours(row_number() OVER (
               PARTITION BY id_fg, id_pr, epoch_us(ts_h) % 3600000000 ORDER BY ts_h
           )) AS episode
    FROM {{day_ahead_values}} JOIN {{grid_limit_hourly}} USING (id_fg, ts_h)
    WHERE id_ft = 3 AND v_at > grid_limit
)
SELECT id_fg, id_pr, min(ts_h) AS first_hour, max(ts_h) AS last_hour, count(*) AS n_hours,
       sum(excess) AS excess_kwh, max(excess) AS peak_kwh
FROM curtailed
GROUP BY id_fg, id_pr, episode
