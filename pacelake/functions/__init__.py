"""Column expressions: rounding, dates, text formats, heart-rate zones and JSON."""
