"""Structured Streaming jobs that keep store tables up to date. Late-arriving accounting data is never dropped."""
