"""Column expressions shared by the operators: dates, rounding, series math."""
