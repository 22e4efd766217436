WITH matched AS (
    SELECT forecasts.*, coalesce(COLUMNS('^(v_av|availability_.*)$'), 100)
    FROM forecasts LEFT JOIN {{session_availability}} USING (id_fg, ts_h)
    WHERE id_ft IN (3, 6) AND ts_h IS NOT NULL
)
SELECT id_fg, ts_h, id_pr, id_ft, v_at, v_baf, v_av,
       availability_at, availability_i2, availability_i3, availability_i4,
       if(id_ft = 6, v_at, v_at * availability_at / 100) AS adjusted_at,
       if(id_ft = 6, v_iint2, v_iint2 * availability_i2 / 100) AS adjusted_i2,
       if(id_ft = 6, v_iint3, v_iint3 * availability_i3 / 100) AS adjusted_i3,
       if(id_ft = 6, v_iint4, v_iint4 * availability_i4 / 100) AS adjusted_i4
FROM matched
