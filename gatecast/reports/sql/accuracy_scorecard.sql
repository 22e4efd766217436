SELECT id_fg, id_pr, id_ft, variant, count(*) AS n_rows, avg(miss) AS bias, avg(abs(miss)) AS mae,
       sqrt(avg(miss * miss)) AS rmse, avg(abs(errorcap)) AS nmae
FROM (
    SELECT id_fg, id_pr, id_ft,
           unnest(['baf', 'da', 'i2', 'i3', 'i4']) AS variant,
           unnest([error_baf, error_da, error_i2, error_i3, error_i4]) AS miss,
           unnest([errorcap_baf, errorcap_da, errorcap_i2, errorcap_i3, errorcap_i4]) AS errorcap
    FROM {{forecast_evaluation}}
)
WHERE id_pr IS NOT NULL AND miss IS NOT NULL
GROUP BY ALL
