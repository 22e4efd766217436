-- The non-null values of meter points. Each further slot of an hour counts an hour later.
SELECT *, ts + to_hours(hour_index + slot_index) AS ts_h
FROM {{metered_slots}}
WHERE id_mp >= 0 AND v IS NOT NULL
