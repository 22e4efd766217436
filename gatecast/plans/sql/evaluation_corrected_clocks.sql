-- Neither quirk has any effect once slots take no time and each metered hour has a single slot.
WITH planned_series AS (SELECT * REPLACE (0 AS gr) FROM planned_series),
metered_series AS (
    SELECT * REPLACE ({'v': [
        {'v': [{'v': {'v': list_sum([slot.v.v FOR slot IN entry.v])}, 'm': last_m}]}
        FOR entry IN vals.v
    ]} AS vals)
    FROM metered_series
)
FROM {{forecast_evaluation}}
