WITH after_each_load AS (
    (
        WITH forecasts AS (FROM forecasts WHERE ts_h < '2024-03-28 00:00:00+00'),
        planned_series AS (FROM planned_series WHERE last_m < '2024-03-28 00:00:00+00'),
        raw_series AS (FROM raw_series WHERE last_m < '2024-03-28 00:00:00+00'),
        metered_series AS (FROM metered_series WHERE last_m < '2024-03-28 00:00:00+00'),
        outage_events AS (FROM outage_events WHERE modified < '2024-03-28 00:00:00+00')
        SELECT 1 AS load_no, * FROM {{forecast_evaluation}}
    ) UNION ALL (
        WITH forecasts AS (FROM forecasts WHERE ts_h < '2024-04-04 00:00:00+00'),
        planned_series AS (FROM planned_series WHERE last_m < '2024-04-04 00:00:00+00'),
        raw_series AS (FROM raw_series WHERE last_m < '2024-04-04 00:00:00+00'),
        metered_series AS (FROM metered_series WHERE last_m < '2024-04-04 00:00:00+00'),
        outage_events AS (FROM outage_events WHERE modified < '2024-04-04 00:00:00+00')
        SELECT 2, * FROM {{forecast_evaluation}}
    ) UNION ALL
    SELECT 3, * FROM {{forecast_evaluation}}
)
SELECT load_no, id_fg, (ts_h AT TIME ZONE 'UTC')::DATE AS utc_day, count(*) AS n_rows,
       sum(COLUMNS('^(v_metered|capacity|grid_limit|v_av|availability_.*)$')) AS 'sum_\0',
       sum(COLUMNS('^abserror_.*')) AS 'sum_\0'
FROM after_each_load
GROUP BY ALL
