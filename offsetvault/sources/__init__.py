"""Readers for the log and its metadata tables, and writers for archives."""
