-- Every slot of metered_series, null ones too.
SELECT * EXCLUDE (slots, slot), len(slots) AS n_slots, slot.v.v AS v, slot.m AS m
FROM (
    SELECT *, generate_subscripts(slots, 1) - 1 AS slot_index, unnest(slots) AS slot
    FROM (
        SELECT * EXCLUDE (vals),
               generate_subscripts(vals.v, 1) - 1 AS hour_index, unnest(vals.v).v AS slots
        FROM metered_series
    )
)
