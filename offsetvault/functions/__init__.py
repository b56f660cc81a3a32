"""Column expressions shared by the operators: byte layouts, hashes, header lookups, time."""
