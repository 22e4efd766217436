WITH versions AS (
    SELECT id_series, start_reference, end_reference, modified AS known_from, count(*) AS n_events,
           min(start_validity) AS first_start, max(end_validity) AS last_end, min(pct) AS min_pct,
           floor(epoch(min(start_validity)))::BIGINT AS start_s
    FROM outage_events
    WHERE COLUMNS(['id_series', 'start_reference', 'end_reference', 'modified']) IS NOT NULL
    GROUP BY ALL
)
SELECT id_series, start_reference, end_reference, (row_number() OVER plan)::INT AS version_no,
       known_from, lead(known_from) OVER plan AS known_to, n_events, first_start, last_end, min_pct,
       start_s - floor(epoch(known_from))::BIGINT AS notice_s,
       start_s - lag(start_s) OVER plan AS shift_s
FROM versions
WINDOW plan AS (PARTITION BY id_series, start_reference, end_reference ORDER BY known_from)
