"""Column expressions shared by the operators: parsing, tokens and times."""
