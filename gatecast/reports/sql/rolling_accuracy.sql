SELECT DISTINCT id_fg, id_pr, id_ft, utc_day,
       count(*) OVER one_day AS n_day, avg(abs(error_kwh)) OVER one_day AS mae_day,
       count(*) OVER seven_days AS n_week, avg(abs(error_kwh)) OVER seven_days AS mae_week,
       avg(error_kwh) OVER seven_days AS bias_week
FROM (SELECT *, timezone('UTC', ts_h)::DATE AS utc_day FROM {{day_ahead_pairs}})
WHERE id_ft IN (3, 6)
WINDOW one_day AS (PARTITION BY id_fg, id_pr, id_ft, utc_day),
       seven_days AS (PARTITION BY id_fg, id_pr, id_ft ORDER BY utc_day RANGE 6 PRECEDING)
