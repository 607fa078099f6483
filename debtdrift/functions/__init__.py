"""Column expressions shared by the operators: dates, keys, numbers, text and arrays."""
