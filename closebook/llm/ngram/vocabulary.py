"""Assign word ids by corpus frequency without collecting the vocabulary on a single node.

Texts are tokenized once and stored in *blocks* of a few megabytes. Each block is dictionary-encoded against its
distinct ``words``, so only those dictionaries are joined with the vocabulary, rather than every token.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, monotonically_increasing_id

from closebook.llm.arrays import sizes_to_offsets, mix64
from closebook.llm.corpus import sanitize_text
from closebook.llm.ngram.packing import pack
from closebook.llm.ngram.routing import (
    PACKET_SCHEMA,
    Router,
    repartition_by_address,
    group_indices,
    coalesce_tables,
    receive,
)
from closebook.llm.tasks import Columns, map_arrow_batches, map_text_batches
from closebook.llm.words import EncodedWords
from closebook.plans.ordering import number_rows
from closebook.plans.staging import stage

BLOCK_BYTES = 8 << 20

# Sentinel token that ends a text and precedes its first word. It cannot collide with a real word.
BOUNDARY = "\n"

_BLOCK_SCHEMA = (
    "block_id bigint, doc_ids array<bigint>, learned array<boolean>, sizes binary, codes binary, "
    "words array<string>, counts array<bigint>"
)


@dataclass
class Frequencies:
    """Run-length encoded training counts by word id: ``sizes[i]`` consecutive ids each have count ``counts[i]``.

    Ids are ordered by descending count. N tokens have fewer than sqrt(2 N) distinct counts, which bounds the size of
    this table. All unknown words share the id that follows the last vocabulary id.
    """

    counts: list[int]
    sizes: list[int]

    @classmethod
    def of(cls, vocabulary: DataFrame) -> Frequencies:
        """Build the frequency table from the output of ``build_vocabulary``."""
        histogram = sorted(
            vocabulary.groupBy("count").agg(F.count("*")).collect(), reverse=True
        )
        return cls([count for count, _ in histogram], [size for _, size in histogram])

    @property
    def n_words(self) -> int:
        """The number of distinct training tokens."""
        return int(self._first_ids[-1])

    @property
    def n_tokens(self) -> int:
        """The number of training tokens."""
        return int(self._tokens_before[-1])

    def count(self, word_ids: np.ndarray) -> np.ndarray:
        """Return the training count of each word."""
        return self._counts[self._class_of(word_ids)]

    def probability(self, word_ids: np.ndarray) -> np.ndarray:
        """Return each word's add-one smoothed probability, treating all unknown words as a single word."""
        return (self.count(word_ids) + 1) / (self.n_tokens + self.n_words + 1)

    def tokens_before(self, word_ids: np.ndarray) -> np.ndarray:
        """Return, for each word, the cumulative count of all words with smaller ids."""
        runs = self._class_of(word_ids)
        return (
            self._tokens_before[runs]
            + (word_ids - self._first_ids[runs]) * self._counts[runs]
        )

    def _class_of(self, word_ids: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._first_ids, word_ids, "right") - 1

    @cached_property
    def _counts(self) -> np.ndarray:
        return np.array([*self.counts, 0], np.int64)

    @cached_property
    def _first_ids(self) -> np.ndarray:
        return sizes_to_offsets(np.array(self.sizes, np.int64))

    @cached_property
    def _tokens_before(self) -> np.ndarray:
        return sizes_to_offsets(self._counts[:-1] * np.diff(self._first_ids))


def split_into_blocks(
    docs: DataFrame, train_condition: Column, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Tokenize documents into staged blocks. ``counts`` only includes documents matching ``train_condition``.

    Each row gets a unique id, ``ticket``, equal to its block id plus its offset within the block.
    """
    is_train = train_condition.eqNullSafe(True).alias("learned")
    input_df = docs.select(
        col("doc_id").cast("long"), sanitize_text("text").alias("text"), is_train
    )
    return stage(
        map_text_batches(
            input_df.withColumn("ticket", monotonically_increasing_id()),
            _block,
            _BLOCK_SCHEMA,
            block_bytes,
        )
    )


def build_vocabulary(blocks: DataFrame) -> DataFrame:
    """Return ``word``, ``count`` and ``word_id`` per distinct training token, with ids from 0 by descending count."""
    block_counts = blocks.selectExpr(
        "inline(arrays_zip(words, counts)) AS (word, count)"
    ).filter("count > 0")
    word_counts = block_counts.groupBy("word").agg(F.sum("count").alias("count"))
    # Most words tie on count. Adding a hash tiebreaker to the first sort key avoids nearly all string comparisons.
    sort_key = expr("pmod(xxhash64(word), 65536) - 65536 * count")
    return number_rows(stage(word_counts), "word_id", [sort_key, "word"], after=-1)


def with_word_ids(
    blocks: DataFrame, vocabulary: DataFrame, unknown_id: int, fan_out: int
) -> DataFrame:
    """Replace each block's ``words`` and ``counts`` columns with ``word_ids`` from the vocabulary."""
    block_words = blocks.selectExpr("block_id", "posexplode(words) AS (slot, word)")
    # Vocabulary partitions are much smaller than the other side, and a shuffle hash join avoids sorting either side.
    joined_df = block_words.join(
        vocabulary.hint("shuffle_hash"), "word", "left"
    ).selectExpr("block_id", "slot", f"ifnull(word_id, {unknown_id}L) AS word_id")
    router = Router(max(blocks.count(), 1), fan_out)
    by_block = repartition_by_address(
        router.relay(
            map_arrow_batches(
                joined_df, partial(_route_word_ids, router), PACKET_SCHEMA
            )
        )
    )
    word_ids = stage(
        map_arrow_batches(
            by_block, _order_word_ids_by_slot, "block_id bigint, word_ids array<bigint>"
        )
    )
    return blocks.drop("words", "counts").join(word_ids, "block_id")


def _route_word_ids(
    router: Router, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for table in coalesce_tables(
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ):
        yield router.send(mix64(table[0].view(np.uint64)) % router.addresses, table)


def _order_word_ids_by_slot(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for _, tables in receive(batches):
        block_ids, slots, word_ids = np.hstack(list(tables))
        for block_id, indices in group_indices(block_ids):
            ordered_ids = np.empty_like(indices)
            ordered_ids[slots[indices]] = word_ids[indices]
            yield {"block_id": [block_id], "word_ids": [ordered_ids]}


def _block(batch: pa.RecordBatch) -> Columns:
    words = EncodedWords.split(pc.ascii_lower(batch["text"]))
    dictionary = pa.concat_arrays(
        [words.distinct, pa.array([BOUNDARY], words.distinct.type)]
    )
    codes = np.insert(words.codes, words.offsets[1:], len(words.distinct))
    train_mask = np.repeat(
        batch["learned"].to_numpy(zero_copy_only=False), words.sizes + 1
    )
    list_values = {
        "doc_ids": batch["doc_id"],
        "learned": batch["learned"],
        "words": dictionary,
        "counts": np.bincount(codes[train_mask], minlength=len(dictionary)),
    }
    list_columns = {
        name: pa.ListArray.from_arrays([0, len(values)], values)
        for name, values in list_values.items()
    }
    return {
        "block_id": batch["ticket"][:1],
        **list_columns,
        "sizes": [pack(words.sizes + 1)],
        "codes": [pack(codes)],
    }
