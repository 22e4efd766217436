WITH days AS (
    SELECT id_fg, ts_h - to_microseconds(epoch_us(ts_h) % 86400000000) AS ts,
           list({'hour_of_day': hour(timezone('UTC', ts_h)), 'kwh': v_metered}) AS entries
    FROM {{metered_by_group}}
    GROUP BY ALL
)
SELECT *, list_count(hourly)::INT AS n_hours, list_sum(hourly) AS total_kwh
FROM (
    SELECT id_fg, ts,
           [list_sum([e.kwh FOR e IN entries IF e.hour_of_day = i]) FOR i IN range(24)] AS hourly
    FROM days
)
