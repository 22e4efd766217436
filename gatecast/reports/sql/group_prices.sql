-- The country of each group, with the prices that hold there in each hour.
WITH countries AS (
    SELECT id_fg, lower(trim(country, ' ')) AS plain
    FROM meter_points
    WHERE id_status IN (1, 2, 4) AND plain <> ''
    GROUP BY id_fg, plain
    QUALIFY row_number() OVER (PARTITION BY id_fg ORDER BY count(*) DESC, plain) = 1
)
SELECT id_fg, ts_h, plain AS country, price_day_ahead, price_short, price_long
FROM countries JOIN imbalance_prices AS prices ON plain = lower(trim(prices.country, ' '))
WHERE price_day_ahead + price_short + price_long IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id_fg, ts_h ORDER BY published_at DESC NULLS LAST, price_id DESC
) = 1
