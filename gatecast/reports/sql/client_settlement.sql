WITH charges AS (
    SELECT id_fg, ts_h, country, price_day_ahead, coalesce(median_kwh, 0) - v_metered AS kwh,
           if(sum(kwh) OVER (PARTITION BY country, ts_h) > 0.000001, price_short, price_long)
               AS price
    FROM {{metered_by_group}}
    JOIN {{group_prices}} USING (id_fg, ts_h)
    LEFT JOIN {{consensus_forecast}} USING (id_fg, ts_h)
), shares AS (
    SELECT *, if(sum(abs(energy)) OVER same_hour = 0, 1 / count(*) OVER same_hour,
                 abs(energy) / sum(abs(energy)) OVER same_hour) AS part
    FROM (SELECT id_fg, ts_h, id_mp, sum(v) AS energy FROM {{active_readings}} GROUP BY ALL)
    WINDOW same_hour AS (PARTITION BY id_fg, ts_h)
)
SELECT coalesce(nullif(lower(trim(points.client, ' ')), ''), 'unknown') AS client, charges.country,
       (ts_h AT TIME ZONE 'UTC')::DATE AS utc_day, count(DISTINCT id_mp) AS n_points,
       sum(energy) AS energy_kwh, sum(energy * price_day_ahead / 1000) AS revenue,
       sum(part * kwh * (price - price_day_ahead) / 1000) AS imbalance_charge
FROM shares JOIN charges USING (id_fg, ts_h) JOIN meter_points AS points USING (id_mp)
GROUP BY 1, 2, 3
