SELECT id_fg, count(*) AS n_documents, count(*) - count(delay) AS n_undated,
       count(*) FILTER (delay > 24) AS n_late,
       avg(delay) AS mean_delay_hours, max(delay) AS max_delay_hours
FROM (SELECT *, (epoch_us(last_m) - epoch_us(ts)) / 3600000000 - 24 AS delay FROM metered_series)
WHERE id_mp >= 0 AND id_fg IS NOT NULL AND ts IS NOT NULL
GROUP BY ALL
