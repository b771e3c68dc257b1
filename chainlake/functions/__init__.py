"""Column functions: time buckets, local clocks, calendars and pricing formulas."""
