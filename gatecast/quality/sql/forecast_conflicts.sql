SELECT id_fg, ts_h, id_pr, id_ft, count(*) AS n_rows,
       count(DISTINCT [v_at, v_iint2, v_iint3, v_iint4, v_baf]) AS n_versions,
       n_versions > 1 AS is_conflict, min(v_at) AS min_v_at, max(v_at) AS max_v_at
FROM forecasts
WHERE COLUMNS(['id_fg', 'ts_h', 'id_pr', 'id_ft']) IS NOT NULL
GROUP BY id_fg, ts_h, id_pr, id_ft
HAVING n_rows > 1
