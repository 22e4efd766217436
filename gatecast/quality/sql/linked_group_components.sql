WITH RECURSIVE memberships AS (
    FROM (SELECT id_fg, id_mp FROM metered_series UNION SELECT id_fg, id_mp FROM meter_points)
    WHERE id_fg IS NOT NULL AND id_mp >= 0
), reached AS (
    SELECT id_fg, id_fg AS other FROM memberships
    UNION
    SELECT reached.id_fg, there.id_fg
    FROM reached
    JOIN memberships here ON here.id_fg = other
    JOIN memberships there ON there.id_mp = here.id_mp
), members AS (
    SELECT id_fg, min(other) AS family_id FROM reached GROUP BY ALL
)
FROM members
JOIN (
    SELECT family_id, count(DISTINCT id_fg) AS n_groups, count(DISTINCT id_mp) AS n_points
    FROM members JOIN memberships USING (id_fg)
    GROUP BY ALL
) USING (family_id)
