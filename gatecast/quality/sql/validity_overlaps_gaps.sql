WITH periods AS (
    FROM meter_point_details WHERE id_mp IS NOT NULL AND start_validity < end_validity
), pieces AS (
    SELECT *, lead(since) OVER (PARTITION BY id_mp ORDER BY since) AS till,
           (SELECT count(*) FROM periods
            WHERE id_mp = bounds.id_mp AND start_validity <= since AND since < end_validity)
               AS cover
    FROM (
        SELECT DISTINCT id_mp, unnest([start_validity, end_validity]) AS since FROM periods
    ) bounds
), stretches AS (
    SELECT *, row_number() OVER (PARTITION BY id_mp ORDER BY since)
              - row_number() OVER (PARTITION BY id_mp, kind ORDER BY since) AS stretch
    FROM (SELECT *, CASE WHEN cover = 0 THEN 'gap' WHEN cover > 1 THEN 'overlap' END AS kind
          FROM pieces)
)
SELECT id_mp, min(since) AS stretch_start, max(till) AS stretch_end, kind, max(cover) AS max_cover
FROM stretches
WHERE kind IS NOT NULL AND till IS NOT NULL
GROUP BY id_mp, kind, stretch
