WITH messages AS MATERIALIZED {{feed_messages}}
FROM (SELECT message_id, verdict FROM messages)
LEFT JOIN (
    SELECT message_id, id_fg, id_mp, id_mt, ts, last_m, list_count(flatten(entries)) AS n_values,
           coalesce(list_sum(flatten(entries)), 0) AS total_kwh
    FROM messages
    WHERE verdict = 'ok'
) USING (message_id)
