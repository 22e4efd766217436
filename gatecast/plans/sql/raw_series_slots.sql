SELECT doc_id, hour_index::INT AS hour_index, slot_index::INT AS slot_index, id_fg, id_mp, id_mt,
       ts + to_hours(hour_index) AS ts_h,
       ts + to_hours(hour_index) + to_minutes(slot_index * gr) AS ts_slot,
       v
FROM {{raw_slots}}
WHERE id_mp >= 0 AND ts IS NOT NULL AND gr IS NOT NULL AND v IS NOT NULL
