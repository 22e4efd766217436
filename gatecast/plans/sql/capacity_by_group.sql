SELECT id_fg, ts_h, sum(capacity) AS capacity
FROM {{capacity_hourly}} JOIN meter_point_details USING (id_mp)
WHERE start_validity <= ts_h AND ts_h < end_validity
GROUP BY ALL
