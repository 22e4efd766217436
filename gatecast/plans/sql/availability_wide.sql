WITH known AS MATERIALIZED {{gate_availability}}
SELECT id_fg, ts_h, da.local_hour, da.availability AS av_da,
       i6.availability AS av_i6, i8.availability AS av_i8, i12.availability AS av_i12,
       i16.availability AS av_i16, i18.availability AS av_i18, v_av
FROM (FROM known WHERE gate = 'DA') da
LEFT JOIN (FROM known WHERE gate = 'I6') i6 USING (id_fg, ts_h)
LEFT JOIN (FROM known WHERE gate = 'I8') i8 USING (id_fg, ts_h)
LEFT JOIN (FROM known WHERE gate = 'I12') i12 USING (id_fg, ts_h)
LEFT JOIN (FROM known WHERE gate = 'I16') i16 USING (id_fg, ts_h)
LEFT JOIN (FROM known WHERE gate = 'I18') i18 USING (id_fg, ts_h)
LEFT JOIN {{availability_actual}} USING (id_fg, ts_h)
