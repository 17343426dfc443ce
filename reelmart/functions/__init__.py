"""Column expressions: typed values, dates, text and nested record lists."""
