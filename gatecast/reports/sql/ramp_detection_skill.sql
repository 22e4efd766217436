WITH pairs AS (FROM {{day_ahead_pairs}} WHERE id_ft = 3),
changes AS (
    SELECT id_fg, id_pr, ts_h, capacity,
           pairs.v_metered - earlier.v_metered AS metered, pairs.v_at - earlier.v_at AS forecast
    FROM pairs
    JOIN (SELECT * REPLACE (ts_h + to_hours(1) AS ts_h) FROM pairs) earlier
        USING (id_fg, id_pr, ts_h)
    JOIN {{capacity_by_group}} USING (id_fg, ts_h)
    WHERE capacity > 0
), steps AS MATERIALIZED (
    SELECT id_fg, id_pr, epoch(ts_h) AS moment,
           if(5 * abs(metered) >= capacity, sign(metered), NULL) AS actual,
           if(5 * abs(forecast) >= capacity, sign(forecast), NULL) AS forecast
    FROM changes
)
SELECT id_fg, id_pr, count(*) AS n_steps, count(actual) AS n_actual, count(forecast) AS n_forecast,
       count(actual) FILTER (EXISTS (
           FROM steps near
           WHERE near.id_fg = step.id_fg AND near.id_pr = step.id_pr
             AND near.forecast = step.actual AND abs(near.moment - step.moment) <= 3600
       )) AS n_hit,
       count(forecast) FILTER (NOT EXISTS (
           FROM steps near
           WHERE near.id_fg = step.id_fg AND near.id_pr = step.id_pr
             AND near.actual = step.forecast AND abs(near.moment - step.moment) <= 3600
       )) AS n_false
FROM steps step
GROUP BY id_fg, id_pr
