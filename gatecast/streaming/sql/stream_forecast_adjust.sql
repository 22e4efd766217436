FROM {{grid_limit_cap}}
