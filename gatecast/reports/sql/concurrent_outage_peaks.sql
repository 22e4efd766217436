WITH outages AS MATERIALIZED (
    SELECT id_fg, id_mp, valid_from, valid_to
    FROM {{outage_effective_timeline}} JOIN meter_points USING (id_mp)
    WHERE pct < 100 AND id_fg IS NOT NULL
), pieces AS (
    SELECT *, lead(since) OVER (PARTITION BY id_fg ORDER BY since) AS till
    FROM (SELECT DISTINCT id_fg, unnest([valid_from, valid_to]) AS since FROM outages)
), covered AS (
    SELECT id_fg, since, till, count(*) AS n_open
    FROM pieces JOIN outages USING (id_fg)
    WHERE valid_from <= since AND since < valid_to
    GROUP BY ALL
)
SELECT id_fg, n_points, max(n_open) AS peak_points,
       first(since ORDER BY n_open DESC, since) AS peak_at,
       sum(epoch_us(till) - epoch_us(since)) / 3600000000 AS outage_hours
FROM covered
JOIN (SELECT id_fg, count(DISTINCT id_mp) AS n_points FROM outages GROUP BY ALL) USING (id_fg)
GROUP BY ALL
