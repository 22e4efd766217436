SELECT doc_id, hour_index::INT AS hour_index, slot_index::INT AS slot_index, id_fg, id_mp,
       n_slots::INT AS n_slots,
       ts + to_hours(hour_index)
          + to_microseconds((slot_index * 7200000 + n_slots) // (2 * n_slots) * 1000) AS ts_slot,
       v, m AS modified
FROM {{planned_slots}}
WHERE id_mt = 10 AND id_mp >= 0 AND ts IS NOT NULL
