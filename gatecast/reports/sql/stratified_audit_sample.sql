SELECT id_fg, ts_h, id_pr, sha256(id_fg || '|' || id_pr || '|' || epoch_us(ts_h)) AS ticket,
       error_kwh, greatest(count(*) OVER (PARTITION BY id_fg) / 20, 1) AS weight
FROM {{day_ahead_pairs}}
WHERE id_ft = 3
QUALIFY row_number() OVER (PARTITION BY id_fg ORDER BY ticket) <= 20
