SELECT * EXCLUDE (gate) FROM {{gate_availability}} WHERE gate = 'DA'
