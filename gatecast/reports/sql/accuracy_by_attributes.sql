WITH scored AS MATERIALIZED (FROM {{forecast_evaluation}} WHERE error_da IS NOT NULL),
labels AS (
    SELECT id_fg, dimension, coalesce(nullif(lower(trim(text, ' ')), ''), 'unknown') AS label
    FROM (
        SELECT id_fg, unnest(['country', 'client', 'mp_class']) AS dimension,
               unnest([country, client, mp_class]) AS text
        FROM meter_points
        WHERE id_status IN (1, 2, 4)
    )
    UNION
    SELECT id_fg, 'all', 'all' FROM scored
)
SELECT dimension, label, id_ft, count(DISTINCT id_fg) AS n_groups, count(*) AS n_rows,
       avg(abserror_da) AS mae, avg(abs(errorcap_da)) AS nmae
FROM scored JOIN labels USING (id_fg)
GROUP BY ALL
