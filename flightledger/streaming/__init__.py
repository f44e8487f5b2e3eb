"""Structured Streaming jobs: trigger intake, quarantine and the report refresh stream."""
