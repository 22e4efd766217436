SELECT id_fg, ts_h, id_pr, id_ft, v_at, v_metered, v_at - v_metered AS error_kwh
FROM {{day_ahead_values}} JOIN {{metered_by_group}} USING (id_fg, ts_h)
