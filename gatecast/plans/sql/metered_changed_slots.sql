SELECT doc_id, hour_index::INT AS hour_index, slot_index::INT AS slot_index, id_fg, id_mp, ts_h, v
FROM {{metered_readings}}
WHERE last_m >= TIMESTAMPTZ '2024-03-30 00:00:00+00'
