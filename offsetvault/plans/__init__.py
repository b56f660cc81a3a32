"""End-to-end jobs: each reads the tables of one folder, runs operators with its parameters,
writes what the job must leave behind, and returns its result as a DataFrame."""
