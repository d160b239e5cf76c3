"""Accounting logic implemented as DataFrame transformations. These operators never modify the ledger."""
