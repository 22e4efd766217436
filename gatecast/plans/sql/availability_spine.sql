WITH hours AS (
    SELECT * EXCLUDE (vals),
           ts + to_hours(generate_subscripts(vals.v, 1) - 1) AS ts_h,
           ts - to_microseconds(offset_ms * 1000) AS midnight,
           to_microseconds(lat_fg * 1000) AS gate_time
    FROM planned_series
    WHERE id_mt = 9 AND id_mp >= 0 AND id_fg IS NOT NULL AND ts IS NOT NULL
)
SELECT doc_id, ts_h, id_fg, id_mp,
       hour(timezone('UTC', ts_h + to_minutes(gr)))::INT AS clock_hour,
       ts AS day_start, offset_ms, lat_fg,
       midnight - to_hours(24) + gate_time AS da_1, midnight + gate_time AS da_2,
       midnight + to_hours(6) AS i6_1, midnight + to_hours(30) AS i6_2,
       midnight + to_hours(8) AS i8_1, midnight + to_hours(32) AS i8_2,
       midnight + to_hours(12) AS i12_1, midnight + to_hours(36) AS i12_2,
       midnight + to_hours(16) AS i16_1, midnight + to_hours(40) AS i16_2,
       midnight + to_hours(18) AS i18_1, midnight + to_hours(42) AS i18_2
FROM hours
