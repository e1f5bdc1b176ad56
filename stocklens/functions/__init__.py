"""Column expressions shared by the reports: rounding, moments, dates and text."""
