WITH errors AS (
    SELECT id_fg, id_pr, id_ft,
           list_sort(list(abs(error_kwh)) FILTER (trains)) AS training,
           coalesce(list(abs(error_kwh)) FILTER (NOT trains), []) AS test
    FROM (SELECT *, ts_h < TIMESTAMPTZ '2024-04-01 00:00:00+00' AS trains FROM {{day_ahead_pairs}})
    WHERE id_ft IN (3, 6)
    GROUP BY ALL
)
SELECT id_fg, id_pr, id_ft, len(training) AS n_train, len(test) AS n_test, half_width,
       list_avg([(miss <= half_width)::INT FOR miss IN test]) AS coverage
FROM (SELECT *, training[(9 * (len(training) + 1) + 9) // 10] AS half_width FROM errors)
WHERE n_train >= 24
