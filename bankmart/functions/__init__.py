"""Column expressions: money, dates, account rules and CSV fields."""
