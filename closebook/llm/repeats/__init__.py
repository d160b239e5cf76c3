"""Cross-document deduplication of long passages."""
