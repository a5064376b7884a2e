"""Column builders: rules, rounding, dates, text widths, parsing and geometry."""
