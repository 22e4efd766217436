FROM {{forecast_evaluation}}
WHERE ts_h <= TIMESTAMPTZ '2024-03-25 00:00:00+00' OR ts_h >= TIMESTAMPTZ '2024-04-01 00:00:00+00'
UNION ALL (
    WITH forecasts AS (
        FROM forecasts WHERE ts_h BETWEEN '2024-03-25 00:00:00+00' AND '2024-04-01 00:00:00+00'
    ), planned_series AS (
        FROM planned_series WHERE ts BETWEEN '2024-03-24 00:00:00+00' AND '2024-04-01 00:00:00+00'
    ), raw_series AS (
        FROM raw_series WHERE ts BETWEEN '2024-03-24 00:00:00+00' AND '2024-04-01 00:00:00+00'
    ), metered_series AS (
        FROM metered_series WHERE last_m >= '2024-03-30 00:00:00+00'
    )
    FROM {{forecast_evaluation}}
)
