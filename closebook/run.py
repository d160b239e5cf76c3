"""Job run metadata: start time, run ID and user."""

import uuid
from dataclasses import dataclass, field
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from closebook.functions.times import timestamp_ntz_literal


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


@dataclass(frozen=True)
class Run:
    """Audit metadata that a job adds to the rows it writes.

    Jobs never read the system clock directly, so a run can be replayed. Restarting a resumable
    job with the same ``run_id`` resumes that run instead of starting a new one.
    """

    at: datetime = field(default_factory=_utc_now)
    run_id: str = field(default_factory=lambda: str(uuid.uuid4()))
    user_id: int | None = None

    @property
    def day(self) -> date:
        """The business date that determines which rules and cost centers are in effect."""
        return self.at.date()

    @property
    def timestamp(self) -> Column:
        """The run's start time as a literal column."""
        return timestamp_ntz_literal(self.at)

    def tag(self, df: DataFrame) -> DataFrame:
        """Add a ``run_id`` column to identify this run's rows in a report table."""
        return df.withColumn("run_id", lit(self.run_id))
