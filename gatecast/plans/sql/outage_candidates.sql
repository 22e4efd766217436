SELECT doc_id, ts_h, event_id, id_fg, id_mp,
       (start_reference <= ts_h AND ts_h < min_start) IS TRUE AS is_before,
       (start_validity <= ts_h AND ts_h <= end_validity) IS TRUE AS is_inside,
       (max_end < ts_h AND ts_h <= end_reference) IS TRUE AS is_after,
       pct, modified
FROM {{availability_spine}} JOIN {{outage_envelope}} USING (id_mp)
WHERE is_before OR is_inside OR is_after
