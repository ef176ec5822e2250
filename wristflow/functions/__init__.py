"""Column expressions for validation, UTC time, deterministic hashing, CSV and JSON."""
