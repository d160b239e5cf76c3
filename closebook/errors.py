"""Errors that callers are expected to handle."""


class Refused(Exception):
    """Raised when a job's precondition is not met. Nothing was written."""


class NoEligibleRecordsError(Refused):
    """Raised when a job finds no eligible records to process."""


class SchemaMismatchError(Refused):
    """Raised when a declared column is missing from an input table or has the wrong type."""


class ControlTotalMismatchError(Exception):
    """Raised when a copied table's control totals do not match those of its source."""


class ConcurrentWrite(Exception):
    """Raised when another job modified a table this job writes or depends on. Nothing was committed, so retry."""
