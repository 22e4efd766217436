FROM forecasts WHERE ts_h BETWEEN '2024-03-20 06:00:00+00' AND '2024-04-05 18:00:00+00'
