SELECT id_fg,
       row_number() OVER (
           PARTITION BY id_fg ORDER BY round(abserror_da, 6) DESC, ts_h, id_pr, id_ft
       )::INT AS place,
       ts_h, id_pr, id_ft, abserror_da
FROM (
    SELECT id_fg, ts_h, id_pr, id_ft, max(abserror_da) AS abserror_da
    FROM {{forecast_evaluation}}
    WHERE id_pr IS NOT NULL AND abserror_da IS NOT NULL
    GROUP BY ALL
)
QUALIFY place <= 10
