WITH series AS (
    SELECT 'planned_series' AS source_table, * EXCLUDE (vals),
           [[slot.v FOR slot IN entry.v] FOR entry IN vals.v] AS entries
    FROM planned_series
    UNION ALL
    SELECT 'raw_series', * EXCLUDE (vals), [[slot.v FOR slot IN entry.v] FOR entry IN vals.v]
    FROM raw_series
    UNION ALL
    SELECT 'metered_series', * EXCLUDE (vals), [[slot.v.v FOR slot IN entry.v] FOR entry IN vals.v]
    FROM metered_series
)
SELECT source_table, doc_id, 'null_header' AS problem FROM series
WHERE id_fg IS NULL OR id_mt IS NULL OR ts IS NULL OR gr IS NULL
UNION ALL
SELECT source_table, doc_id, 'hour_count' FROM series
WHERE coalesce(len(entries), 0) != 24
UNION ALL
SELECT source_table, doc_id, 'slot_count' FROM series
WHERE len([slots FOR slots IN entries IF coalesce(len(slots), 0) * gr != 60]) > 0
UNION ALL
SELECT source_table, doc_id, 'no_values' FROM series
WHERE list_max(flatten(entries)) IS NULL
UNION ALL
SELECT source_table, doc_id, 'repeated_key' FROM series
WHERE id_mp >= 0 AND id_fg IS NOT NULL AND id_mt IS NOT NULL AND ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY source_table, id_fg, id_mp, id_mt, ts ORDER BY doc_id) > 1
