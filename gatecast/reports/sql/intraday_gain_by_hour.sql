WITH offsets AS (
    SELECT id_fg, timezone('UTC', ts)::DATE AS utc_day, max(offset_ms) AS offset_ms
    FROM planned_series
    WHERE id_mt = 9
    GROUP BY ALL
)
SELECT id_ft, hour(timezone('UTC', ts_h) + to_microseconds(offset_ms * 1000))::INT AS local_hour,
       count(*) AS n_rows, avg(abserror_da) AS mae_da, avg(abserror_i2) AS mae_i2,
       avg(abserror_i3) AS mae_i3, avg(abserror_i4) AS mae_i4,
       least(mae_i2, mae_i3, mae_i4) / nullif(mae_da, 0) AS best_ratio
FROM (SELECT *, timezone('UTC', ts_h)::DATE AS utc_day FROM {{forecast_evaluation}})
JOIN offsets USING (id_fg, utc_day)
WHERE offset_ms + abserror_da + abserror_i2 + abserror_i3 + abserror_i4 IS NOT NULL
GROUP BY id_ft, local_hour
