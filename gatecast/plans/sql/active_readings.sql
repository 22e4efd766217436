-- The readings that count towards a group's production.
SELECT *
FROM {{metered_readings}}
WHERE id_fg IS NOT NULL AND ts IS NOT NULL
  AND id_mp IN (SELECT id_mp FROM meter_points WHERE id_status IN (1, 2, 4))
