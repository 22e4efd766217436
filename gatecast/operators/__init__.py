"""Generic DataFrame operators: unnesting, skew-resistant joins and windows, intervals, graphs."""
