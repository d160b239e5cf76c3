"""Rolling forecasts. A series is keyed by budget, account and cost center, and has one amount per period."""
