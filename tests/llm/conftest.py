from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def sample(sample_data: Path) -> str:
    """Return the directory containing 1,000 sample documents with their pages, labels and benchmark."""
    return str(sample_data / "sf0.01")
