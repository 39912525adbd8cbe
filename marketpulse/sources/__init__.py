"""Readers and writers: stored tables, topic logs, serving tables, dead letters."""
