-- A fitted value is the greatest, over the bins up to its own, of the least mean of a span of
-- bins that starts there.
WITH speeds AS (
    SELECT id_mp, ts + to_hours(hour_index) AS ts_h, floor(2 * avg(v))::BIGINT AS speed_bin
    FROM {{raw_slots}}
    WHERE id_mt = 4 AND v IS NOT NULL
    GROUP BY ALL
), bins AS MATERIALIZED (
    SELECT id_mp, speed_bin, count(*) AS n_hours, sum(v) AS energy
    FROM speeds JOIN {{metered_point_hours}} USING (id_mp, ts_h)
    GROUP BY ALL
), spans AS (
    SELECT bins.*, sum(later.energy) OVER span / sum(later.n_hours) OVER span AS span_mean
    FROM bins JOIN bins later ON later.id_mp = bins.id_mp AND later.speed_bin >= bins.speed_bin
    WINDOW span AS (PARTITION BY bins.id_mp, bins.speed_bin ORDER BY later.speed_bin)
)
SELECT id_mp, speed_bin, n_hours, energy / n_hours AS mean_kwh,
       max(min(span_mean)) OVER (PARTITION BY id_mp ORDER BY speed_bin) AS fitted_kwh
FROM spans
GROUP BY id_mp, speed_bin, n_hours, energy
