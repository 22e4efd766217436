WITH hours AS (
    SELECT id_fg, ts_h, count(*) AS n_values, count(*) FILTER (is_read) AS n_read,
           sum(if(is_read, 0, v)) AS unseen_kwh
    FROM (SELECT *, last_m >= '2024-03-30 00:00:00+00' AS is_read FROM {{active_readings}})
    WHERE ts_h > '2024-03-25 00:00:00+00' AND ts_h < '2024-04-01 00:00:00+00'
    GROUP BY ALL
)
SELECT id_fg, timezone('UTC', ts_h)::DATE AS utc_day, count(*) AS n_hours,
       count(*) FILTER (n_read = 0) AS n_lost,
       count(*) FILTER (0 < n_read AND n_read < n_values) AS n_partial,
       sum(unseen_kwh) AS unseen_kwh
FROM hours
GROUP BY ALL
