-- The greatest day-ahead value of each complete forecast key.
SELECT id_fg, ts_h, id_pr, id_ft, max(v_at) AS v_at
FROM forecasts
WHERE COLUMNS(['id_fg', 'ts_h', 'id_pr', 'id_ft', 'v_at']) IS NOT NULL
GROUP BY ALL
