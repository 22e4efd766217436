WITH hours AS (
    SELECT id_fg, ts_h, sum(v) AS v_metered, coalesce(max(offset_ms), 0) AS offset_ms
    FROM {{active_readings}}
    GROUP BY ALL
)
SELECT id_fg, (timezone('UTC', ts_h) + to_microseconds(offset_ms * 1000))::DATE AS local_day,
       count(*) AS n_hours, sum(v_metered) AS energy_kwh, max(v_metered) AS peak_kwh,
       first(ts_h ORDER BY v_metered DESC, ts_h) AS peak_at,
       sum(v_metered) FILTER (capacity > 0) / sum(capacity) FILTER (capacity > 0) AS capacity_factor
FROM hours LEFT JOIN {{capacity_by_group}} USING (id_fg, ts_h)
GROUP BY ALL
