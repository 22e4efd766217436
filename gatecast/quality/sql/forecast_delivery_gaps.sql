WITH delivered AS MATERIALIZED (FROM {{day_ahead_values}} WHERE epoch_us(ts_h) % 3600000000 = 0),
expected AS (
    SELECT id_fg, id_pr, id_ft, since + to_hours(unnest(range(n_hours))) AS ts_h
    FROM (
        SELECT id_fg, id_pr, id_ft, min(ts_h) AS since,
               (epoch_us(max(ts_h)) - epoch_us(min(ts_h))) // 3600000000 AS n_hours
        FROM delivered
        GROUP BY ALL
    )
), missing AS (
    SELECT *, ts_h - to_hours(row_number() OVER feed) AS gap
    FROM expected ANTI JOIN delivered USING (id_fg, id_pr, id_ft, ts_h)
    WINDOW feed AS (PARTITION BY id_fg, id_pr, id_ft ORDER BY ts_h)
)
SELECT id_fg, id_pr, id_ft, min(ts_h) AS first_hour, max(ts_h) AS last_hour, count(*) AS n_hours
FROM missing
GROUP BY id_fg, id_pr, id_ft, gap
