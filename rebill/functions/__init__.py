"""Column expressions: order numbers, patient codes, date windows, messages."""
