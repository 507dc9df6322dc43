"""Column expressions: identifiers, names, fiscal calendar, arrays, display text."""
