WITH outages AS (
    SELECT *, max(end_validity) OVER (
               PARTITION BY id_mp ORDER BY start_validity, event_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS reached
    FROM {{point_events}}
    WHERE id_mp IS NOT NULL AND pct < 100 AND start_validity <= end_validity
)
SELECT id_mp, period_start, max(end_validity) AS period_end, count(*) AS n_events,
       min(pct) AS min_pct
FROM (
    SELECT *, max(start_validity) FILTER (reached IS NULL OR reached < start_validity)
                  OVER (PARTITION BY id_mp ORDER BY start_validity, event_id) AS period_start
    FROM outages
)
GROUP BY ALL
