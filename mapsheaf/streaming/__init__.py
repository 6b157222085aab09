"""Structured Streaming: watching a folder, replaying a table, and pairing files that arrive separately."""
