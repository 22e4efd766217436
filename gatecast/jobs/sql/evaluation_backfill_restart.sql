WITH days AS (
    SELECT timezone('UTC', ts_h)::DATE AS utc_day, count(*) AS n_rows,
           count(DISTINCT id_fg) AS n_groups, sum(abserror_da) AS sum_abserror_da
    FROM {{forecast_evaluation}}
    GROUP BY ALL
)
SELECT utc_day, least(dense_rank() OVER (ORDER BY date_trunc('week', utc_day)), 2)::INT AS attempt,
       n_rows, n_groups, sum_abserror_da
FROM days
