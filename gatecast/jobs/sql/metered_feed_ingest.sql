SELECT message_id, hour_index::INT AS hour_index, slot_index::INT AS slot_index, id_fg, id_mp,
       last_m, ts + to_hours(hour_index + slot_index) AS ts_h, v
FROM (
    SELECT *, generate_subscripts(slots, 1) - 1 AS slot_index, unnest(slots) AS v
    FROM (
        SELECT *, generate_subscripts(entries, 1) - 1 AS hour_index, unnest(entries) AS slots
        FROM {{feed_messages}}
        WHERE verdict = 'ok' AND id_mp >= 0
    )
)
WHERE v IS NOT NULL
