"""A two-level index from URL keys to captures, modeled on a compressed CDXJ index.

Each line holds a key and a JSON entry. Lines are globally sorted and range-partitioned into shards. A shard is a file
of gzip blocks plus a sparse index of each block's last key and byte range. A lookup is routed to the shards whose
range covers its key, binary-searches their sparse indexes, and reads only the blocks that may contain the key.
"""

import json
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

from closebook.llm import files
from closebook.llm.tasks import Columns, map_arrow_batches, iter_rows
from closebook.llm.warc.records import compress, decompress

BLOCK_LINES = 1000

# Cap the shard count because the shard list is broadcast to every lookup task. Shard size is unbounded.
_MAX_SHARDS = 20_000
_ROWS_PER_BATCH = 4096
_SHARD_SCHEMA = "shard string, first_key string, last_key string"


def write_index(
    entries: DataFrame, folder: str, block_lines: int = BLOCK_LINES
) -> None:
    """Write an index of ``entries`` (key, entry) to a new folder.

    Neither column may contain line breaks, and keys must not contain spaces. The entry is part of the sort order,
    so the lines of a hot key are spread across multiple shards.
    """
    n_shards = min(
        int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions")), _MAX_SHARDS
    )
    partitioned_entries = entries.select("key", "entry").repartitionByRange(
        n_shards, "key", "entry"
    )
    write_partition = partial(_write_shard, folder=folder, block_lines=block_lines)
    map_arrow_batches(
        partitioned_entries.sortWithinPartitions("key", "entry"),
        write_partition,
        _SHARD_SCHEMA,
    ).write.parquet(f"{folder}/shards")


def search_index(keys: DataFrame, folder: str) -> DataFrame:
    """Return ``key`` and ``entry`` for each index line that matches ``keys``. Lookup keys are deduplicated."""
    spark = keys.sparkSession
    shard_rows = spark.read.schema(_SHARD_SCHEMA).parquet(f"{folder}/shards").collect()
    shards = spark.sparkContext.broadcast(
        sorted((row.first_key, row.last_key, row.shard) for row in shard_rows)
    )

    def route_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        first_keys, last_keys = ([bounds[i] for bounds in shards.value] for i in (0, 1))
        for batch in batches:
            routes = [
                (shard, key)
                for key in batch["key"].to_pylist()
                for shard in range(
                    bisect_left(last_keys, key), bisect_right(first_keys, key)
                )
            ]
            yield {
                "shard": [shard for shard, _ in routes],
                "key": [key for _, key in routes],
            }

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard, lookups in groupby(iter_rows(batches), itemgetter("shard")):
            matches = _search_shard(
                f"{folder}/{shards.value[shard][2]}", map(itemgetter("key"), lookups)
            )
            for lines in batched(matches, _ROWS_PER_BATCH):
                yield {
                    "key": [key for key, _ in lines],
                    "entry": [entry for _, entry in lines],
                }

    routed_keys = map_arrow_batches(
        keys.select("key").distinct(), route_keys, "shard int, key string"
    )
    keys_by_shard = routed_keys.repartitionById(
        max(len(shard_rows), 1), "shard"
    ).sortWithinPartitions("shard", "key")
    return map_arrow_batches(
        keys_by_shard, search_partition, "key string, entry string"
    )


def _write_shard(
    batches: Iterator[pa.RecordBatch], folder: str, block_lines: int
) -> Iterator[Columns]:
    blocks = batched(iter_rows(batches), block_lines)
    if (block := next(blocks, None)) is None:
        return
    shard_name = uuid.uuid4().hex
    first_key = block[0]["key"]
    sparse_index = []
    with files.create(f"{folder}/{shard_name}.cdxj.gz") as stream:
        while block:
            member = compress(
                "".join(f"{line['key']} {line['entry']}\n" for line in block).encode()
            )
            sparse_index.append((block[-1]["key"], stream.tell(), len(member)))
            stream.write(member)
            block = next(blocks, None)
    with files.create(f"{folder}/{shard_name}.directory.json") as stream:
        stream.write(json.dumps(sparse_index).encode())
    yield {
        "shard": [shard_name],
        "first_key": [first_key],
        "last_key": [sparse_index[-1][0]],
    }


def _search_shard(shard_path: str, keys: Iterator[str]) -> Iterator[list[str]]:
    """Yield the lines matching ``keys``, which must be in ascending order. Each block is read at most once."""
    sparse_index = json.loads(
        files.read_buffer(f"{shard_path}.directory.json").to_pybytes()
    )
    get_key = itemgetter(0)
    with files.open_random_access(f"{shard_path}.cdxj.gz") as source:

        @lru_cache(1)
        def read_block(block_id: int) -> list[list[str]]:
            _, offset, length = sparse_index[block_id]
            return [
                line.split(" ", 1)
                for line in decompress(source.read_at(length, offset))
                .decode()
                .split("\n")[:-1]
            ]

        for key in keys:
            last_block_id = min(
                bisect_right(sparse_index, key, key=get_key), len(sparse_index) - 1
            )
            for lines in map(
                read_block,
                range(bisect_left(sparse_index, key, key=get_key), last_block_id + 1),
            ):
                yield from lines[
                    bisect_left(lines, key, key=get_key) : bisect_right(
                        lines, key, key=get_key
                    )
                ]
