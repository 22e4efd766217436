WITH versions AS (
    SELECT id_fg, id_mp, id_mt, ts, true AS was_stored, doc_id AS source_id, last_m,
           count(v) AS n_values, coalesce(sum(v), 0) AS total_kwh
    FROM metered_series LEFT JOIN (SELECT doc_id, v FROM {{metered_slots}}) USING (doc_id)
    WHERE COLUMNS(['id_fg', 'id_mp', 'id_mt', 'ts']) IS NOT NULL
    GROUP BY ALL
    UNION ALL
    SELECT id_fg, id_mp, id_mt, ts, false, message_id, last_m, n_values, total_kwh
    FROM {{metered_feed_validate}}
    WHERE verdict = 'ok'
)
SELECT id_fg, id_mp, id_mt, ts,
       CASE WHEN was_stored THEN 'kept'
            WHEN bool_or(was_stored) OVER same_key THEN 'updated'
            ELSE 'inserted' END AS outcome,
       source_id, last_m, n_values, total_kwh
FROM versions
WINDOW same_key AS (PARTITION BY id_fg, id_mp, id_mt, ts)
QUALIFY row_number() OVER (
    same_key ORDER BY last_m DESC NULLS LAST, was_stored DESC, source_id DESC
) = 1
