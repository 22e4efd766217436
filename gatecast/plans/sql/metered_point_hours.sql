SELECT id_mp, ts_h, v, doc_id, count(*) OVER (PARTITION BY id_mp, ts_h) AS n_readings
FROM {{metered_readings}}
WHERE ts IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id_mp, ts_h ORDER BY m DESC NULLS LAST, doc_id DESC, slot_index
) = 1
