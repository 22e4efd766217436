-- Each distinct message with its verdict, its fields, and its slot values as a list of lists.
WITH messages AS MATERIALIZED (
    SELECT DISTINCT *, if(json_valid(body), body, NULL)::JSON AS doc FROM metered_feed
), fields AS (
    SELECT *,
           [if(json_type(id) IN ('BIGINT', 'UBIGINT'), id::VARCHAR, NULL)
            FOR id IN json_extract(doc, ['$.data.idFG', '$.data.idMP', '$.data.idMT'])] AS ids,
           [if(strftime(try_strptime(at_text, '%Y-%m-%dT%H:%M:%S.%gZ'), '%Y-%m-%dT%H:%M:%S.%gZ')
                   = at_text, TRY_CAST(at_text AS TIMESTAMPTZ), NULL)
            FOR at_text IN json_extract_string(doc, ['/data/ts/$date', '/data/lastM/$date'])]
               AS instants,
           TRY_CAST(ids[1] AS BIGINT) AS id_fg, TRY_CAST(ids[2] AS BIGINT) AS id_mp,
           TRY_CAST(ids[3] AS INT) AS id_mt, instants[1] AS ts, instants[2] AS last_m
    FROM messages
)
SELECT message_id, published_at, id_fg, id_mp, id_mt, ts, last_m,
       CASE WHEN body IS NULL OR trim(body, ' ') = '' THEN 'empty'
            WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN id_fg IS NULL OR id_mp IS NULL OR id_mt IS NULL THEN 'bad_id'
            WHEN ts IS NULL OR last_m IS NULL THEN 'bad_time'
            WHEN json_type(doc, '$.data.values.v') = 'ARRAY'
             AND json_type(doc, '$.data.values.v[*]') <@ ['NULL', 'OBJECT']
             AND json_type(doc, '$.data.values.v[*].v') <@ ['NULL', 'ARRAY']
             AND json_type(doc, '$.data.values.v[*].v[*]') <@ ['NULL', 'OBJECT']
             AND json_type(doc, '$.data.values.v[*].v[*].v') <@ ['NULL', 'OBJECT']
             AND json_type(doc, '$.data.values.v[*].v[*].v.v')
                 <@ ['NULL', 'DOUBLE', 'BIGINT', 'UBIGINT'] THEN 'ok'
            ELSE 'bad_values' END AS verdict,
       [[TRY_CAST(json_extract(slot, '$.v.v') AS DOUBLE) FOR slot IN json_extract(entry, '$.v[*]')]
        FOR entry IN json_extract(doc, '$.data.values.v[*]')] AS entries
FROM fields
