SELECT id_fg, id_mp, id_mt, ts, count(*) AS n_versions,
       last(message_id ORDER BY last_m, message_id) AS message_id, max(last_m) AS last_m,
       first(total_kwh ORDER BY last_m, message_id) AS first_kwh,
       last(total_kwh ORDER BY last_m, message_id) AS latest_kwh
FROM {{metered_feed_validate}}
WHERE verdict = 'ok'
GROUP BY ALL
