"""Column expressions for numbers, text, dates, HTML and geospatial coordinates."""
