WITH closures AS (
    SELECT doc_id, ts_h, clock_hour, offset_ms,
           unnest(['DA', 'DA', 'I6', 'I6', 'I8', 'I8',
                   'I12', 'I12', 'I16', 'I16', 'I18', 'I18']) AS gate,
           unnest([1, 2, 1, 2, 1, 2, 1, 2, 1, 2, 1, 2]) AS closure_no,
           unnest([da_1, da_2, i6_1, i6_2, i8_1, i8_2,
                   i12_1, i12_2, i16_1, i16_2, i18_1, i18_2]) AS closes
    FROM {{availability_spine}}
), leads AS (
    SELECT *, (floor(epoch(closes)) - floor(epoch(modified)))::BIGINT AS lead_s
    FROM {{outage_candidates}}
    JOIN closures USING (doc_id, ts_h)
    JOIN (SELECT event_id, start_validity, end_validity FROM outage_events) USING (event_id)
)
SELECT id_fg, id_mp, ts_h, gate, closure_no, event_id, pct, lead_s, clock_hour, offset_ms
FROM leads
WHERE lead_s >= 0
QUALIFY row_number() OVER (
    PARTITION BY id_fg, id_mp, ts_h, gate, closure_no
    ORDER BY lead_s, start_validity NULLS LAST, end_validity NULLS LAST, pct NULLS LAST,
             event_id, doc_id
) = 1
