"""Intercompany reconciliation: check that each entity's entries are offset in its counterparty's books."""
