WITH production AS {{metered_by_group}}
FROM {{scored_production}}
