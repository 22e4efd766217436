SELECT published_at - to_microseconds(epoch_us(published_at) % 3600000000) - to_hours(age)
           AS window_start,
       count(*) AS n_deliveries, count(DISTINCT message_id) AS n_messages,
       count(DISTINCT message_id) FILTER (verdict != 'ok') AS n_rejected,
       count(DISTINCT message_id) FILTER (published_at > last_m + to_hours(1)) AS n_late
FROM (SELECT message_id, published_at, unnest(range(6)) AS age FROM metered_feed)
JOIN {{metered_feed_validate}} USING (message_id)
GROUP BY ALL
