"""Column expressions for the value formats that ledgers use."""
