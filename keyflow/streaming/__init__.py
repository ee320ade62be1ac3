"""Structured Streaming jobs: log transport, keyed table state, windowed joins and
membership, each with a checkpoint so a restart resumes where it stopped."""
