"""DataFrame-to-DataFrame operators over logs, archives, restores and their metadata."""
