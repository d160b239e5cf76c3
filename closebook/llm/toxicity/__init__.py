"""Document toxicity scoring with a weighted finite-state grammar."""
