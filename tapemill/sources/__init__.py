"""Data sources: archived tables, the message topic, and streaming replays of an archive."""
