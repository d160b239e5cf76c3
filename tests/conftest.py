import os
from collections.abc import Callable, Iterator
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from closebook import Ledger, LedgerStore, build_session
from tests.hostile import generate_adversarial_tables
from tests.rows import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "8g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """The folder that holds the sample ledgers sf0.001, sf0.01 and sf0.1."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dirs(
    sample_data: Path, tmp_path_factory: pytest.TempPathFactory
) -> dict[str, str]:
    """Return the ledger directories used to check every query against its reference SQL."""
    return {
        "sample": str(sample_data / "sf0.01"),
        "hostile": write_tables(
            tmp_path_factory.mktemp("hostile"), **generate_adversarial_tables(seed=1)
        ),
    }


@pytest.fixture
def make_folder(tmp_path: Path) -> Callable[..., str]:
    """Return a factory that writes the given tables to a new directory. Omitted tables are written empty."""
    counter = count()
    return lambda **tables: write_tables(tmp_path / f"tables-{next(counter)}", **tables)


@pytest.fixture
def make_ledger(
    spark: SparkSession, make_folder: Callable[..., str]
) -> Callable[..., Ledger]:
    return lambda **tables: Ledger.from_parquet(spark, make_folder(**tables))


@pytest.fixture
def make_store(
    spark: SparkSession, make_folder: Callable[..., str]
) -> Callable[..., LedgerStore]:
    def create_store(**tables: list[dict]) -> LedgerStore:
        seed_dir = make_folder(**tables)
        return LedgerStore(spark, f"{seed_dir}-store", seed_dir)

    return create_store


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark session settings for one test and restore them on teardown."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def like_a_cluster(configure: Callable[[dict[str, str]], None]) -> None:
    """Disable automatic broadcast joins and partition coalescing so small inputs are planned like large ones."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
