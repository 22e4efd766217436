SELECT DISTINCT id_fg, country || '|' AS country, client || '|' AS client,
       mp_class || '|' AS mp_class
FROM meter_points
WHERE id_status IN (1, 2, 4)
