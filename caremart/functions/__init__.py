"""Column expressions shared by all jobs: text, identifiers, numbers, dates, state codes."""
