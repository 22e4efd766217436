WITH announced AS (
    SELECT id_fg, ts_h, avg(pct) AS availability,
           max(clock_hour) + max(offset_ms) / 3600000 AS local_hour
    FROM {{asof_point_availability}}
    WHERE gate = 'DA' AND closure_no = 1
    GROUP BY ALL
)
SELECT id_fg, timezone('UTC', ts_h)::DATE AS utc_day,
       CASE WHEN local_hour < 0 THEN 'previous_day'
            WHEN local_hour > 23 THEN 'between_days'
            ELSE 'no_clock' END AS reason,
       count(*) AS n_hours, avg(availability) AS mean_availability
FROM announced ANTI JOIN (FROM {{gate_availability}} WHERE gate = 'DA') USING (id_fg, ts_h)
WHERE availability < 100
GROUP BY ALL
