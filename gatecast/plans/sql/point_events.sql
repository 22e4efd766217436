-- The events of outage series, with their meter point.
SELECT outage_events.*, id_mp
FROM outage_events JOIN series_definitions USING (id_series)
WHERE id_mt = 11
