-- Over captures(page_id, url, fetched_at) and entries(list_name, pattern, action, listed_at,
-- expires_at), for plainly written addresses and entries that do not tie.
WITH parsed AS (
    SELECT *, lower(regexp_extract(url, '//([^/?#:]+)', 1)) AS host,
        regexp_extract(url, '//[^/?#]+([^?#]*)', 1) AS path
    FROM captures
), latest AS (
    SELECT page_id, fetched_at, e.*, split_part(pattern, '/', 1) AS listed_host
    FROM parsed JOIN entries e
        ON listed_at <= fetched_at AND pattern <> ''
        AND ends_with('.' || host, '.' || split_part(pattern, '/', 1))
        AND starts_with(path || '/', regexp_extract(pattern, '/.*') || '/')
    QUALIFY row_number() OVER (PARTITION BY page_id, list_name, pattern ORDER BY listed_at DESC) = 1
), deciding AS (
    SELECT page_id, list_name, pattern, action, listed_at AS valid_from
    FROM latest
    WHERE action <> 'remove' AND (expires_at IS NULL OR fetched_at < expires_at)
    QUALIFY row_number() OVER (
        PARTITION BY page_id
        ORDER BY length(listed_host) DESC, length(pattern) DESC, action DESC, list_name DESC
    ) = 1
)
SELECT page_id, url, fetched_at,
    CASE WHEN coalesce(host, '') = '' THEN 'invalid' WHEN fetched_at IS NULL THEN 'undated'
        ELSE coalesce(action, 'unlisted') END AS verdict,
    verdict IN ('allow', 'unlisted') AS kept, list_name, pattern, valid_from
FROM parsed LEFT JOIN deciding USING (page_id)
