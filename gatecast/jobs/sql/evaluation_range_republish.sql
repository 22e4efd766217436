SELECT *, 2 AS load_no
FROM {{forecast_evaluation}}
WHERE ts_h BETWEEN '2024-03-27 06:00:00+00' AND '2024-04-03 18:00:00+00'
UNION ALL (
    WITH metered_series AS (FROM metered_series WHERE last_m < '2024-04-01 00:00:00+00')
    SELECT *, 1
    FROM {{forecast_evaluation}}
    WHERE ts_h NOT BETWEEN '2024-03-27 06:00:00+00' AND '2024-04-03 18:00:00+00'
)
