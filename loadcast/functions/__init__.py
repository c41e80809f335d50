"""Column expressions: null-safe numerics, text parsing, calendar and weather terms."""
