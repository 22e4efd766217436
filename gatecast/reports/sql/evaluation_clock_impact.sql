SELECT id_fg, count(published) AS n_published, avg(published) AS mae_published,
       count(corrected) AS n_corrected, avg(corrected) AS mae_corrected
FROM (
    SELECT id_fg, abserror_da AS published FROM {{forecast_evaluation}}
    UNION ALL BY NAME
    SELECT id_fg, abserror_da AS corrected FROM {{evaluation_corrected_clocks}}
)
GROUP BY ALL
