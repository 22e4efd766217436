WITH earlier AS (
    WITH metered_series AS (FROM metered_series WHERE last_m < TIMESTAMPTZ '2024-04-05 00:00:00+00')
    SELECT id_fg, ts_h, v_metered AS old_metered, avg(abserror_da) AS old_mae
    FROM {{forecast_evaluation}}
    GROUP BY ALL
), later AS (
    SELECT id_fg, ts_h, v_metered AS new_metered, avg(abserror_da) AS new_mae
    FROM {{forecast_evaluation}}
    GROUP BY ALL
)
SELECT id_fg, ts_h, if(old_metered IS NULL, 'added', 'restated') AS change_kind,
       old_metered, new_metered, old_mae, new_mae
FROM later LEFT JOIN earlier USING (id_fg, ts_h)
WHERE old_metered IS NULL OR abs(new_metered - old_metered) > 0.001
