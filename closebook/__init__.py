"""Budgeting and period-end accounting on Apache Spark."""

from closebook.errors import ConcurrentWrite, Refused
from closebook.ledger import Ledger
from closebook.run import Run
from closebook.session import build_session
from closebook.sources.store import LedgerStore

__all__ = [
    "ConcurrentWrite",
    "Ledger",
    "LedgerStore",
    "Refused",
    "Run",
    "build_session",
]
