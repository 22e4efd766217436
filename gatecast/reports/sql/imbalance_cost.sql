WITH positions AS (
    SELECT id_fg, ts_h, id_pr, id_ft, max(error_da) AS kwh
    FROM {{forecast_evaluation}}
    WHERE id_pr IS NOT NULL AND error_da IS NOT NULL
    GROUP BY ALL
)
SELECT id_pr, id_ft, (ts_h AT TIME ZONE 'UTC')::DATE AS utc_day,
       count(*) AS n_positions, count(*) FILTER (country IS NULL) AS n_unpriced,
       coalesce(sum(kwh) FILTER (kwh > 0 AND country IS NOT NULL), 0) AS short_kwh,
       coalesce(sum(-kwh) FILTER (kwh < 0 AND country IS NOT NULL), 0) AS long_kwh,
       coalesce(sum(greatest(kwh, 0) * (price_short - price_day_ahead) / 1000), 0) AS short_cost,
       coalesce(sum(least(kwh, 0) * (price_long - price_day_ahead) / 1000), 0) AS long_cost,
       short_cost + long_cost AS total_cost
FROM positions LEFT JOIN {{group_prices}} USING (id_fg, ts_h)
GROUP BY 1, 2, 3
