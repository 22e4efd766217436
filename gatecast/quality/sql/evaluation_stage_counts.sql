WITH scored AS (FROM {{grid_limit_cap}} SEMI JOIN {{metered_by_group}} USING (id_fg, ts_h))
SELECT id_fg,
       count(*) FILTER (stage = 'forecasts') AS n_forecasts,
       count(*) FILTER (stage = 'median') AS n_median,
       count(*) FILTER (stage = 'availability') AS n_availability,
       count(*) FILTER (stage = 'adjusted') AS n_adjusted,
       count(*) FILTER (stage = 'capped') AS n_capped,
       count(*) FILTER (stage = 'scored') AS n_scored,
       count(*) FILTER (stage = 'labelled') AS n_labelled,
       count(*) FILTER (stage = 'published') AS n_published
FROM (
    SELECT id_fg, if(ts_h IS NULL, 'untimed', 'forecasts') AS stage FROM forecasts
    UNION ALL SELECT id_fg, 'median' FROM forecasts WHERE ts_h IS NOT NULL AND id_ft IN (3, 6)
    UNION ALL SELECT id_fg, 'availability' FROM {{session_availability}}
    UNION ALL SELECT id_fg, 'adjusted' FROM {{forecast_adjust}}
    UNION ALL SELECT id_fg, 'capped' FROM {{grid_limit_cap}}
    UNION ALL SELECT id_fg, 'scored' FROM scored
    UNION ALL SELECT id_fg, 'labelled' FROM scored LEFT JOIN {{group_attributes}} USING (id_fg)
    UNION ALL SELECT id_fg, 'published' FROM {{forecast_evaluation}}
)
GROUP BY id_fg
