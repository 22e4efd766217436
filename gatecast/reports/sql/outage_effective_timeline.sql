WITH usable AS (
    FROM {{point_events}}
    WHERE COLUMNS(['id_mp', 'pct', 'modified']) IS NOT NULL AND start_validity < end_validity
), bounds AS (
    SELECT DISTINCT id_mp, unnest([start_validity, end_validity]) AS valid_from FROM usable
), winners AS (
    SELECT bounds.*, first(pct ORDER BY modified DESC, event_id DESC) AS pct
    FROM bounds
    LEFT JOIN usable
        ON usable.id_mp = bounds.id_mp
        AND start_validity <= valid_from AND valid_from < end_validity
    GROUP BY ALL
), changes AS (
    FROM winners QUALIFY pct IS DISTINCT FROM lag(pct) OVER (PARTITION BY id_mp ORDER BY valid_from)
)
SELECT id_mp, valid_from,
       lead(valid_from) OVER (PARTITION BY id_mp ORDER BY valid_from) AS valid_to, pct
FROM changes
QUALIFY pct IS NOT NULL
