"""Query plan patterns that distribute work evenly when keys are skewed."""
