"""Column expressions: text, validity checks, cryptography and audit hashing."""
