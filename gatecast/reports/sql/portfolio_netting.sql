WITH pairs AS (
    SELECT *, timezone('UTC', ts_h)::DATE AS utc_day FROM {{day_ahead_pairs}} WHERE id_ft IN (3, 6)
), gross AS (
    SELECT id_pr, id_ft, utc_day, count(DISTINCT id_fg) AS n_groups,
           sum(abs(error_kwh)) AS gross_kwh
    FROM pairs
    GROUP BY ALL
), netted AS (
    SELECT id_pr, id_ft, utc_day,
           sum(if(net > 0, net, 0)) AS short_kwh, sum(if(net < 0, -net, 0)) AS long_kwh
    FROM (SELECT id_pr, id_ft, utc_day, ts_h, sum(error_kwh) AS net FROM pairs GROUP BY ALL)
    GROUP BY ALL
)
SELECT *, (short_kwh + long_kwh) / nullif(gross_kwh, 0) AS net_share
FROM gross JOIN netted USING (id_pr, id_ft, utc_day)
