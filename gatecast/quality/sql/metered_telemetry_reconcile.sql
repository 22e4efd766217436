WITH telemetry AS (
    SELECT id_mp, ts + to_hours(hour_index) AS ts_h, avg(v) AS energy
    FROM {{raw_slots}}
    WHERE id_mt = 1 AND id_mp >= 0 AND ts IS NOT NULL AND v IS NOT NULL
    GROUP BY ALL
)
SELECT id_mp, timezone('UTC', ts_h)::DATE AS utc_day, count(v + energy) AS n_both,
       count(*) - count(energy) AS n_meter_only, count(*) - count(v) AS n_telemetry_only,
       coalesce(sum(v) FILTER (energy IS NOT NULL), 0) AS metered_kwh,
       coalesce(sum(energy) FILTER (v IS NOT NULL), 0) AS telemetry_kwh,
       coalesce(sum(abs(v - energy)), 0) AS abs_diff_kwh
FROM {{metered_point_hours}} FULL JOIN telemetry USING (id_mp, ts_h)
WHERE id_mp IN (SELECT id_mp FROM telemetry)
GROUP BY ALL
