"""Rule-based cost allocation between cost centers."""
