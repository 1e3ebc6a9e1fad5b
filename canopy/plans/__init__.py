"""Runnable jobs: each takes a session and a table set folder and returns its result."""
