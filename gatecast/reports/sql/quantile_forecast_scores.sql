WITH pairs AS {{day_ahead_pairs}}
SELECT id_fg, id_pr, count(*) AS n_hours, count(*) FILTER (low > high) AS n_crossed,
       avg((low <= v_metered AND v_metered <= high)::INT) AS coverage,
       avg(high - low) AS mean_width,
       avg(greatest(0.1 * (v_metered - low), -0.9 * (v_metered - low))) AS pinball_10,
       avg(greatest(0.9 * (v_metered - high), -0.1 * (v_metered - high))) AS pinball_90
FROM (SELECT id_fg, ts_h, id_pr, v_metered, v_at AS low FROM pairs WHERE id_ft = 1)
JOIN (SELECT id_fg, ts_h, id_pr, v_at AS high FROM pairs WHERE id_ft = 5) USING (id_fg, ts_h, id_pr)
GROUP BY ALL
