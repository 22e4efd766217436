WITH pairs AS (
    SELECT *, ts_h < TIMESTAMPTZ '2024-04-01 00:00:00+00' AS trains
    FROM {{day_ahead_pairs}}
    WHERE id_ft = 3
), lines AS (
    SELECT id_fg, id_pr, count(*) AS n_train, covar_pop(v_metered, v_at) / var_pop(v_at) AS slope,
           avg(v_metered) - slope * avg(v_at) AS intercept
    FROM pairs
    WHERE trains
    GROUP BY id_fg, id_pr
    HAVING n_train >= 24 AND count(DISTINCT v_at) > 1
)
SELECT id_fg, id_pr, n_train, count(ts_h) AS n_test, slope, intercept,
       avg(abs(error_kwh)) AS mae_before,
       avg(abs(slope * v_at + intercept - v_metered)) AS mae_after
FROM lines LEFT JOIN (FROM pairs WHERE NOT trains) USING (id_fg, id_pr)
GROUP BY ALL
