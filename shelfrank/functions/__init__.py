"""Column expressions for parsing, text, time, deterministic sampling and vectors."""
