SELECT id_fg, ts_h, v_av, av_da AS availability_at,
       CASE floor(local_hour / 12) WHEN 1 THEN av_i12 ELSE av_da END AS availability_i2,
       CASE floor(local_hour / 8) WHEN 1 THEN av_i8 WHEN 2 THEN av_i16
            ELSE av_da END AS availability_i3,
       CASE floor(local_hour / 6) WHEN 1 THEN av_i6 WHEN 2 THEN av_i12 WHEN 3 THEN av_i18
            ELSE av_da END AS availability_i4
FROM {{availability_wide}}
