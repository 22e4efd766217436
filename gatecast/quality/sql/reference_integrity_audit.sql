WITH point_uses AS (
    SELECT 'planned_series' AS source_table, id_mp FROM planned_series
    UNION ALL SELECT 'raw_series', id_mp FROM raw_series
    UNION ALL SELECT 'metered_series', id_mp FROM metered_series
    UNION ALL SELECT 'series_definitions', id_mp FROM series_definitions
    UNION ALL SELECT 'meter_point_details', id_mp FROM meter_point_details
), dangling AS (
    SELECT source_table, id_mp AS missing_id, 'id_mp' AS id_column
    FROM point_uses ANTI JOIN meter_points USING (id_mp)
    WHERE id_mp >= 0
    UNION ALL
    SELECT 'outage_events', id_series, 'id_series'
    FROM outage_events ANTI JOIN series_definitions USING (id_series)
    UNION ALL
    SELECT 'forecasts', id_fg, 'id_fg' FROM forecasts ANTI JOIN meter_points USING (id_fg)
)
SELECT *, count(*) AS n_rows FROM dangling WHERE missing_id IS NOT NULL GROUP BY ALL
