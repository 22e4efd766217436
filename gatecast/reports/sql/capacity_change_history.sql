WITH hours AS (
    SELECT *, capacity IS DISTINCT FROM lag(capacity) OVER point AS is_change
    FROM {{capacity_hourly}}
    WHERE capacity IS NOT NULL
    WINDOW point AS (PARTITION BY id_fg, id_mp ORDER BY ts_h)
), periods AS (
    SELECT id_fg, id_mp, valid_from, capacity, count(*) AS n_hours
    FROM (
        SELECT *, max(ts_h) FILTER (is_change) OVER (PARTITION BY id_fg, id_mp ORDER BY ts_h)
                      AS valid_from
        FROM hours
    )
    GROUP BY ALL
)
SELECT id_fg, id_mp, valid_from, lead(valid_from) OVER history AS valid_to,
       capacity, lag(capacity) OVER history AS previous_capacity, n_hours
FROM periods
WINDOW history AS (PARTITION BY id_fg, id_mp ORDER BY valid_from)
