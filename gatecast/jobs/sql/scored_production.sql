-- The published rows for the hours of a table named production.
SELECT DISTINCT id_fg, ts_h, id_pr, id_ft, v_metered, capacity, grid_limit, v_av,
       v_baf, v_baf - v_metered AS error_baf,
       abs(error_baf) AS abserror_baf, error_baf / nullif(capacity, 0) AS errorcap_baf,
       forecast_at, availability_at, forecast_at - v_metered AS error_da,
       abs(error_da) AS abserror_da, error_da / nullif(capacity, 0) AS errorcap_da,
       forecast_i2, availability_i2, forecast_i2 - v_metered AS error_i2,
       abs(error_i2) AS abserror_i2, error_i2 / nullif(capacity, 0) AS errorcap_i2,
       forecast_i3, availability_i3, forecast_i3 - v_metered AS error_i3,
       abs(error_i3) AS abserror_i3, error_i3 / nullif(capacity, 0) AS errorcap_i3,
       forecast_i4, availability_i4, forecast_i4 - v_metered AS error_i4,
       abs(error_i4) AS abserror_i4, error_i4 / nullif(capacity, 0) AS errorcap_i4
FROM {{grid_limit_cap}} JOIN production USING (id_fg, ts_h)
