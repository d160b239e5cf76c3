"""Fault injection helpers that simulate an application crash at a given commit."""

from collections.abc import Callable
from unittest.mock import patch

import pytest

from closebook import LedgerStore
from closebook.sources.folders import Folder


class SimulatedCrash(BaseException):
    pass


def crash_after_commits(
    num_commits: int, store: LedgerStore, job: Callable[[LedgerStore], object]
) -> LedgerStore:
    """Crash ``job`` after ``num_commits`` commits and return the reopened store.

    The next commit's files are written but never published.
    """
    original_publish = Folder.publish
    remaining_commits = iter(range(num_commits))

    def publish_or_crash(folder: Folder, name: str, text: str) -> bool:
        if next(remaining_commits, None) is None:
            raise SimulatedCrash
        return original_publish(folder, name, text)

    with patch.object(Folder, "publish", publish_or_crash), pytest.raises(
        SimulatedCrash
    ):
        job(store)
    return LedgerStore(
        store.spark, store.folder, seed=store.folder.removesuffix("-store")
    )
