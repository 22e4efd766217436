WITH hours AS (
    SELECT id_fg, ts_h, v_av, capacity, coalesce(lowest, 100) AS expected,
           if(expected - v_av > 0.000001, expected - v_av, 0) AS shortfall
    FROM {{availability_actual}}
    LEFT JOIN (
        SELECT id_fg, ts_h, min(availability) AS lowest
        FROM {{gate_availability}}
        WHERE gate = 'DA'
        GROUP BY ALL
    ) USING (id_fg, ts_h)
    LEFT JOIN {{capacity_by_group}} USING (id_fg, ts_h)
)
SELECT id_fg, timezone('UTC', ts_h)::DATE AS utc_day, count(*) AS n_hours,
       avg(expected) AS mean_expected, avg(v_av) AS mean_actual,
       count(*) FILTER (shortfall > 0) AS short_hours,
       sum(shortfall * coalesce(capacity, 0) / 100) AS short_kwh
FROM hours
GROUP BY ALL
