SELECT id_fg, ts_h, gate, closure_no, avg(pct) AS availability,
       max(clock_hour) + max(offset_ms) / 3600000 AS local_hour
FROM {{asof_point_availability}}
GROUP BY ALL
HAVING (closure_no = 1 AND local_hour BETWEEN 0 AND 23)
    OR (closure_no = 2 AND local_hour BETWEEN 24 AND 48)
