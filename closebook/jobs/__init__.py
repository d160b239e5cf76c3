"""Batch jobs. Each checks its preconditions, runs operators and commits the result to a store."""
