SELECT id_fg, ts_h, id_pr, id_ft, v_baf, v_av,
       availability_at, availability_i2, availability_i3, availability_i4, capacity, grid_limit,
       if(adjusted_at > grid_limit, grid_limit, adjusted_at) AS forecast_at,
       if(adjusted_i2 > grid_limit, grid_limit, adjusted_i2) AS forecast_i2,
       if(adjusted_i3 > grid_limit, grid_limit, adjusted_i3) AS forecast_i3,
       if(adjusted_i4 > grid_limit, grid_limit, adjusted_i4) AS forecast_i4
FROM {{forecast_adjust}}
LEFT JOIN {{capacity_by_group}} USING (id_fg, ts_h)
LEFT JOIN {{grid_limit_hourly}} USING (id_fg, ts_h)
