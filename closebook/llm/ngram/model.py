"""Train an n-gram model on a corpus of any size and score documents with it.

The model is fully distributed. N-grams are sharded by the word immediately before the predicted word, which keeps each
back-off chain within one shard. Each shard is estimated by one task and saved as a trie file. For scoring, blocks send
their n-grams to the shards, whose tasks memory-map the file and return one partial sum per document. Requests and
responses both go through ``routing``, so the work per block does not grow with the number of shards.

To handle skew, a word whose frequency exceeds the shard size is *salted*: its n-grams are spread over as many shards
as needed, using the preceding word as the salt. Its partial bigram counts are merged in *bigram shards*, which use the
following word as the salt. After a salted word, a bigram shard scores the bigram, and the n-gram shard adds the
correction for the longer context. In a trigram model, a word pair with more distinct successors than fit in a shard is
also salted, by its successor. Discounts and the totals for salted contexts are computed over the whole corpus, so
sharding affects scores only through quantization.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator
from dataclasses import asdict, dataclass, field, replace
from functools import cached_property, partial, reduce
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from closebook.llm.arrays import (
    sizes_to_offsets,
    offsets_to_segment_ids,
    hash_pairs,
    run_offsets,
    mix64,
)
from closebook.llm.ngram import routing
from closebook.llm.ngram.packing import zigzag_decode, unpack, zigzag_encode
from closebook.llm.ngram.pairs import SAMPLES_PER_PART, SaltedPairs, hash_context
from closebook.llm.ngram.routing import (
    FAN_OUT,
    PACKET_SCHEMA,
    Router,
    Table,
    rebalance_by_address,
    repartition_by_address,
    receive,
)
from closebook.llm.ngram.smoothing import (
    COUNT_HISTOGRAM_SIZE,
    Smoothing,
    count_histogram,
)
from closebook.llm.ngram.trie import Trie, level_counts, merge_bigrams
from closebook.llm.ngram.vocabulary import (
    BLOCK_BYTES,
    Frequencies,
    split_into_blocks,
    build_vocabulary,
    with_word_ids,
)
from closebook.llm.tasks import Columns, map_arrow_batches, iter_rows
from closebook.plans.staging import (
    prompt_shuffle_cleanup,
    stage,
    stage_result,
    staging_scope,
)
from closebook.sources.folders import Folder

_METADATA_FILE = "model.json"

# Scores are summed as integer multiples of this step, so totals do not depend on the order of shard responses.
_QUANTIZATION_STEP = -(2.0**-12)
# Partial sums for this many consecutive row IDs (the ``ticket`` column) are routed to the same address.
_ROW_IDS_PER_RANGE = 1024

# Per-shard output of the counting stages: one local packet with the count histograms, plus any outgoing packets.
_COUNTS_SCHEMA = f"{PACKET_SCHEMA}, is_kept boolean, censuses array<struct<place bigint, census array<bigint>>>"


@dataclass(frozen=True)
class Layout:
    """Model configuration: n-gram order, size limits that bound task memory, and maximum packets per sender."""

    order: int = 3
    shard_tokens: int = 1 << 19
    block_bytes: int = BLOCK_BYTES
    fan_out: int = FAN_OUT

    def __post_init__(self) -> None:
        if self.order < 2 or self.shard_tokens < 1 or self.fan_out < 2:
            raise ValueError(f"{self} describes no n-gram model")


@dataclass(frozen=True)
class NgramModel:
    """A trained model whose vocabulary and shards are stored in ``folder``."""

    folder: str
    layout: Layout
    frequencies: Frequencies
    split_pairs: SaltedPairs = field(default_factory=SaltedPairs)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> NgramModel:
        """Load a model saved by ``train``."""
        model_dir = Folder(spark, folder)
        metadata = json.loads(model_dir.read(_METADATA_FILE))
        field_types = {
            "layout": Layout,
            "frequencies": Frequencies,
            "split_pairs": SaltedPairs,
        }
        return cls(
            model_dir.location,
            **{
                name: type_(**metadata.get(name, {}))
                for name, type_ in field_types.items()
            },
        )

    @property
    def shard_count(self) -> int:
        """Number of shards that store full n-grams. Bigram shard IDs start after these."""
        return self.frequencies.n_tokens // self.layout.shard_tokens + 1

    @cached_property
    def n_split(self) -> int:
        """Number of salted words. These have the lowest word IDs."""
        frequency_classes = zip(
            self.frequencies.counts, self.frequencies.sizes, strict=True
        )
        return sum(
            size
            for count, size in frequency_classes
            if count > self.layout.shard_tokens
        )

    @property
    def bigram_shard_count(self) -> int:
        """Number of bigram shards: one for each of the leading n-gram shards spanned by the salted words."""
        n_tokens = int(self.frequencies.tokens_before(np.array(self.n_split)))
        return n_tokens // self.layout.shard_tokens + 1 if n_tokens else 0

    @cached_property
    def router(self) -> Router:
        """Router covering both the n-gram shards and the bigram shards."""
        return Router(self.shard_count + self.bigram_shard_count, self.layout.fan_out)

    def stretches(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the shard range of each context word as (first shard, number of shards)."""
        shard_size = self.layout.shard_tokens
        first_shard = (self.frequencies.tokens_before(word_ids) // shard_size).astype(
            np.uint32
        )
        return first_shard, np.maximum(
            -(-self.frequencies.count(word_ids) // shard_size), 1
        ).astype(np.uint32)

    def bigram_shards(self, bigrams: np.ndarray) -> np.ndarray:
        """Return the bigram shard for each bigram. Every context must be a salted word."""
        words, contexts = bigrams
        first_shard, n_shards = self.stretches(np.arange(self.n_split))
        shards = (
            self.shard_count
            + first_shard[contexts]
            + mix64(words.view(np.uint64)) % n_shards[contexts]
        )
        return shards.astype(np.min_scalar_type(2 * self.shard_count))

    def shard_file(self, shard: int) -> str:
        """Return the path of a shard's trie file."""
        return f"{self.folder}/shards/{shard:08d}.arrow"


def train(docs: DataFrame, folder: str, layout: Layout = Layout()) -> NgramModel:
    """Train on all n-grams of all rows and save the model to a new ``folder`` accessible to all executors.

    Text is lowercased (A to Z only), split on ASCII whitespace and terminated with one end token. Duplicate rows are
    counted each time. Empty input produces a model that treats every token as unknown, with probability 1.
    """
    with staging_scope(docs.sparkSession):
        return _train(docs, lit(True), folder, layout)[0]


def score(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for every row, regardless of its ID.

    ``score`` is the log10 probability of the whole text under the model; ``base_score`` uses add-one smoothed unigrams.
    ``n_known`` counts the tokens seen in training. Null or empty text is scored as a single end token. A very long
    text gets its own block and needs about 20 times its size in task memory. Empty input returns no rows.
    """
    spark = docs.sparkSession

    def encode_blocks() -> DataFrame:
        blocks = split_into_blocks(docs, lit(False), model.layout.block_bytes)
        vocabulary = spark.read.parquet(f"{model.folder}/vocabulary")
        return with_word_ids(
            blocks, vocabulary, model.frequencies.n_words, model.layout.fan_out
        )

    return stage_result(
        spark, lambda: _score(stage_result(spark, encode_blocks), model)
    ).drop("held_out")


def train_and_score(
    docs: DataFrame, held_out: Column, folder: str, layout: Layout = Layout()
) -> DataFrame:
    """Train on the rows that are not ``held_out`` and score all rows, reading and encoding the text only once.

    Returns the same columns as ``score``, plus ``held_out`` and ``train_tokens``.
    """

    def compute_scores() -> DataFrame:
        model, blocks = _train(docs, ~held_out, folder, layout)
        return _score(blocks, model).withColumn(
            "train_tokens", lit(model.frequencies.n_tokens).cast("long")
        )

    return stage_result(docs.sparkSession, compute_scores)


def _train(
    docs: DataFrame, is_train: Column, folder: str, layout: Layout
) -> tuple[NgramModel, DataFrame]:
    """Train a model and return it with the blocks of all documents, encoded as word IDs."""
    spark = docs.sparkSession

    def encode_blocks() -> DataFrame:
        blocks = split_into_blocks(docs, is_train, layout.block_bytes)
        with staging_scope(spark):
            build_vocabulary(blocks).write.parquet(f"{folder}/vocabulary")
        vocabulary = spark.read.parquet(f"{folder}/vocabulary")
        return with_word_ids(blocks, vocabulary, vocabulary.count(), layout.fan_out)

    blocks = stage_result(spark, encode_blocks)
    model_dir = Folder(spark, folder)
    model = NgramModel(
        model_dir.location,
        layout,
        Frequencies.of(spark.read.parquet(f"{folder}/vocabulary")),
    )
    with staging_scope(spark), prompt_shuffle_cleanup(spark):
        if layout.order == 3 and model.frequencies.n_words > layout.shard_tokens:
            sampled = map_arrow_batches(
                blocks,
                partial(_sample_trigrams, layout, model.n_split),
                "key bigint, word bigint",
            )
            model = replace(model, split_pairs=SaltedPairs.of(sampled))
        _write_shards(blocks, model).write.parquet(f"{folder}/sizes")
    model_dir.publish(_METADATA_FILE, json.dumps(asdict(model)))
    return model, blocks


def _write_shards(blocks: DataFrame, model: NgramModel) -> DataFrame:
    """Count n-grams, merge cross-shard counts and return the shard sizes. Evaluating the result writes the tries."""
    spark = blocks.sparkSession
    shared = spark.sparkContext.broadcast(model)

    def run_shard_stage(
        outgoing: DataFrame, shards: range, func: Callable
    ) -> DataFrame:
        # Add an empty packet per shard so that shards without data still get a file.
        empty_packets = spark.range(shards.start, shards.stop).toDF("address")
        packets = model.router.relay(outgoing).unionByName(
            empty_packets, allowMissingColumns=True
        )
        return stage(
            map_arrow_batches(
                repartition_by_address(packets), partial(func, shared), _COUNTS_SCHEMA
            )
        )

    ngram_counts = run_shard_stage(
        map_arrow_batches(blocks, partial(_send_counts, shared), PACKET_SCHEMA),
        range(model.shard_count),
        _count_ngrams,
    )
    bigram_counts = run_shard_stage(
        ngram_counts.filter("NOT is_kept"),
        range(model.shard_count, model.router.addresses),
        _merge_bigram_counts,
    )
    n_levels = model.layout.order - 1
    histograms = _sum_count_histograms(
        ngram_counts, n_levels + len(model.split_pairs.keys)
    )
    smoothing = Smoothing.of(
        histograms[:n_levels],
        histograms[n_levels:],
        _sum_count_histograms(bigram_counts, model.n_split),
    )

    packet_cols = ["address", "start", "rows"]
    local_counts = ngram_counts.filter("is_kept").selectExpr(
        *packet_cols, "false AS is_merged"
    )
    responses = model.router.relay(
        bigram_counts.filter("NOT is_kept").select(*packet_cols)
    )
    totals = (
        bigram_counts.filter("is_kept")
        .select(*packet_cols)
        .union(responses)
        .selectExpr("*", "true AS is_merged")
    )
    # Only shards with salted words need the merged totals. The rest are estimated without another shuffle.
    needs_totals = col("address") < model.bigram_shard_count
    estimate = partial(
        _estimate_probabilities, shared, spark.sparkContext.broadcast(smoothing)
    )
    inputs = (
        repartition_by_address(local_counts.filter(needs_totals).union(totals)),
        local_counts.filter(~needs_totals),
    )
    return reduce(
        DataFrame.union,
        (map_arrow_batches(df, estimate, "shard int, n_grams bigint") for df in inputs),
    )


def _sum_count_histograms(shard_counts: DataFrame, n_histograms: int) -> np.ndarray:
    """Sum count histograms across shards, giving one per level, salted pair or salted word."""
    bins = shard_counts.selectExpr("inline(censuses)").selectExpr(
        "place", "posexplode(census) AS (slot, figure)"
    )
    totals = np.zeros((n_histograms, COUNT_HISTOGRAM_SIZE), np.int64)
    for histogram_idx, bin_idx, total in (
        bins.groupBy("place", "slot").sum("figure").collect()
    ):
        totals[histogram_idx, bin_idx] = total
    return totals


def _score(blocks: DataFrame, model: NgramModel) -> DataFrame:
    shared = blocks.sparkSession.sparkContext.broadcast(model)
    response_router = Router(blocks.count() + 1, model.layout.fan_out)
    # Any task can open any shard, so lookups for a hot shard can be split across tasks.
    requests = rebalance_by_address(
        model.router.relay(
            map_arrow_batches(blocks, partial(_send_lookups, shared), PACKET_SCHEMA)
        )
    )
    responses = stage(
        map_arrow_batches(
            requests, partial(_serve_lookups, shared, response_router), PACKET_SCHEMA
        )
    )
    scores = map_arrow_batches(
        repartition_by_address(response_router.relay(responses)),
        _sum_scores,
        "ticket bigint, score double",
    )
    doc_metadata = map_arrow_batches(
        blocks,
        partial(_extract_doc_metadata, shared),
        "ticket bigint, doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, base_score double",
    )
    return doc_metadata.join(scores, "ticket").drop("ticket")


class _Block:
    """An encoded block. Its tokens are ``word_ids[codes]``, and document ``i`` spans ``offsets[i]:offsets[i + 1]``."""

    def __init__(self, row: pa.StructScalar) -> None:
        self.block_id = row["block_id"].as_py()
        self.doc_ids = row["doc_ids"].values
        self.learned = row["learned"].values.to_numpy(zero_copy_only=False)
        self.word_ids = row["word_ids"].values.to_numpy()
        self.codes = unpack(row["codes"].as_py())
        self.offsets = sizes_to_offsets(unpack(row["sizes"].as_py()))

    @classmethod
    def stream(cls, batches: Iterable[pa.RecordBatch]) -> Iterator[_Block]:
        """Iterate over a task's blocks, unpacking one at a time."""
        return (cls(row) for batch in batches for row in batch.to_struct_array())

    def grams(
        self, model: NgramModel, selection: np.ndarray | slice = slice(None)
    ) -> tuple[np.ndarray, Table]:
        """Return the target shards and the n-grams ending at the selected tokens."""
        history = [codes[selection] for codes in self._history(model.layout.order)]
        first_shard, n_shards = model.stretches(self.word_ids)
        word_hashes = mix64(self.word_ids.view(np.uint64)).astype(np.uint32)
        context = history[1]
        salt_codes = history[min(2, len(history) - 1)]
        ngrams = [self.word_ids[codes] for codes in history]
        salts = word_hashes[salt_codes]
        indices, pair_ids = model.split_pairs.find(ngrams)
        salts[indices] += (
            word_hashes[history[0][indices]]
            % np.array(model.split_pairs.parts, np.uint32)[pair_ids]
        )
        return first_shard[context] + salts % n_shards[context], ngrams

    def sampled_trigrams(self, sample_modulus: int) -> Table:
        """Return the training trigrams ending in a hash-based vocabulary sample that is consistent across blocks."""
        is_sampled = (mix64(self.word_ids.view(np.uint64)) >> 32) % sample_modulus == 0
        positions = np.flatnonzero(
            is_sampled[self.codes] & np.repeat(self.learned, np.diff(self.offsets))
        )
        return [self.word_ids[codes[positions]] for codes in self._history(3)]

    def split_bigrams(self, model: NgramModel) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of tokens that follow a salted word, and the bigrams ending at those positions."""
        history = self._history(2)
        positions = np.flatnonzero((self.word_ids < model.n_split)[history[1]])
        return positions, np.stack(
            [self.word_ids[codes[positions]] for codes in history]
        )

    def _history(self, length: int) -> list[np.ndarray]:
        """Return the token codes at lags 0 to ``length - 1``."""
        history = [self.codes]
        for _ in range(length - 1):
            history.append(np.roll(history[-1], 1))
            history[-1][self.offsets[:-1]] = (
                len(self.word_ids) - 1
            )  # The boundary token is last in word_ids.
        return history


def _sample_trigrams(
    layout: Layout, n_split: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for block in _Block.stream(batches):
        trigrams = block.sampled_trigrams(-(-layout.shard_tokens // SAMPLES_PER_PART))
        is_candidate = np.maximum(trigrams[1], trigrams[2]) < n_split
        yield {
            "key": hash_context(trigrams)[is_candidate],
            "word": trigrams[0][is_candidate],
        }


def _send_counts(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for block in _Block.stream(batches):
        shards, ngrams = block.grams(
            shared.value, np.repeat(block.learned, np.diff(block.offsets))
        )
        yield shared.value.router.send(
            shards, [np.ones(len(shards), np.int8), *ngrams], _aggregate_counts
        )


def _count_ngrams(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield each shard's n-gram counts, histograms of its complete counts, and partial bigram counts for salted words.

    Each trigram belongs to exactly one shard, so continuation counts can be summed across shards.
    """
    model = shared.value
    for shard, tables in receive(batches):
        aggregated = np.empty((model.layout.order + 1, 0), np.int64)
        for table in tables:
            aggregated = _aggregate_counts(np.hstack([aggregated, table]))
        counts, ngrams = aggregated[0], np.stack(aggregated[1:])
        bigrams, (bigram_counts, *higher_order_counts) = level_counts(ngrams, counts)
        n_salted = np.searchsorted(bigrams[1], model.n_split)
        histograms = list(
            enumerate(
                map(count_histogram, [bigram_counts[n_salted:], *higher_order_counts])
            )
        )
        indices, pair_ids = model.split_pairs.find(ngrams)
        pair_histograms = [
            (len(histograms) + pair_id, count_histogram(counts[indices[group]]))
            for pair_id, group in routing.group_indices(pair_ids)
        ]
        yield _build_local_packet(shard, aggregated, histograms + pair_histograms)
        partial_counts = [
            np.full(n_salted, shard),
            bigram_counts[:n_salted],
            *bigrams[:, :n_salted],
        ]
        yield _mark_outgoing_packets(
            model.router.send(
                model.bigram_shards(bigrams[:, :n_salted]), partial_counts
            )
        )


def _merge_bigram_counts(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield each bigram shard's merged counts and per-context histograms, and send the totals to the source shards."""
    for shard, tables in receive(batches):
        partial_counts = _concat_tables(tables, rows=4)
        bigrams, totals, inverse = merge_bigrams(partial_counts[2:], partial_counts[1])
        runs = pairwise(run_offsets(bigrams[1]))
        histograms = [
            (bigrams[1, start], count_histogram(totals[start:stop]))
            for start, stop in runs
        ]
        yield _build_local_packet(shard, [totals, *bigrams], histograms)
        yield _mark_outgoing_packets(
            shared.value.router.send(
                partial_counts[0], [totals[inverse], *partial_counts[2:]]
            )
        )


def _estimate_probabilities(
    shared: Broadcast, corpus: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    model, smoothing = shared.value, corpus.value
    unigram = model.frequencies.probability
    for shard, rows in groupby(iter_rows(batches), itemgetter("address")):
        packets = [
            (packet["is_merged"], routing.decode_packet(packet))
            for packet in rows
            if packet["rows"]
        ]
        merged = _concat_tables(
            (table for is_merged, table in packets if is_merged), rows=3
        )
        ngrams, counts, _ = merge_bigrams(merged[1:], merged[0])
        probabilities = smoothing.probabilities(ngrams, counts, unigram)
        starts = run_offsets(ngrams[1])[:-1]
        if shard < model.shard_count:
            # As in a pruned model, the back-off weight covers bigrams in other shards, so probabilities sum to one.
            back_off = (1 - np.add.reduceat(probabilities, starts)) / (
                1 - np.add.reduceat(unigram(ngrams[0]), starts)
            )
            local_counts = _concat_tables(
                (table for is_merged, table in packets if not is_merged),
                model.layout.order + 1,
            )
            counts, ngrams = local_counts[0], local_counts[1:]
            indices, pair_ids = model.split_pairs.find(ngrams)
            salted_contexts = (indices, smoothing.of_pairs[:, pair_ids])
        else:
            back_off = smoothing.back_off[ngrams[1, starts]]
            salted_contexts = None
        trie = Trie.estimate(
            ngrams,
            counts,
            unigram,
            smoothing.levels,
            (probabilities, back_off),
            salted_contexts,
        )
        trie.save(model.shard_file(shard))
        yield {"shard": [shard], "n_grams": [len(counts)]}


def _send_lookups(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    model = shared.value
    for block in _Block.stream(batches):
        row_ids = block.block_id + offsets_to_segment_ids(block.offsets)
        shards, ngrams = block.grams(model)
        yield model.router.send(shards, [row_ids, *ngrams])
        positions, bigrams = block.split_bigrams(model)
        padding = np.zeros(
            (model.layout.order - 2, len(positions)), np.int8
        )  # A relay may coalesce both lookup types.
        yield model.router.send(
            model.bigram_shards(bigrams), [row_ids[positions], *bigrams, *padding]
        )


def _serve_lookups(
    shared: Broadcast, way_back: Router, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    model = shared.value
    for shard, tables in receive(batches):
        trie = Trie.open(model.shard_file(shard))
        for table in tables:
            row_ids = table[0]
            ngrams = table[1 : 2 + len(trie.contexts)]
            scores = trie.log_probabilities(ngrams, model.frequencies.probability)
            if shard < model.bigram_shard_count:
                # After a salted word, a bigram shard supplies the bigram score. Subtract it to avoid double counting.
                salted = np.flatnonzero(ngrams[1] < model.n_split)
                scores[salted] -= trie.of_bigrams().log_probabilities(
                    ngrams[:2, salted], model.frequencies.probability
                )
            starts = run_offsets(row_ids)[:-1]
            range_hashes = mix64(row_ids[starts].view(np.uint64) // _ROW_IDS_PER_RANGE)
            partial_sums = np.add.reduceat(
                (scores / _QUANTIZATION_STEP).round().astype(np.int64), starts
            )
            yield way_back.send(
                range_hashes % way_back.addresses,
                [row_ids[starts], zigzag_encode(partial_sums)],
            )


def _sum_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for _, tables in receive(batches):
        row_ids, partial_sums = np.hstack(list(tables))
        encoded_ids = pa.array(row_ids).dictionary_encode()
        yield {
            "ticket": encoded_ids.dictionary,
            "score": np.bincount(encoded_ids.indices, zigzag_decode(partial_sums))
            * _QUANTIZATION_STEP,
        }


def _extract_doc_metadata(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    frequencies = shared.value.frequencies
    for block in _Block.stream(batches):
        starts = block.offsets[:-1]
        yield {
            "ticket": block.block_id + np.arange(len(starts)),
            "doc_id": block.doc_ids,
            "held_out": ~block.learned,
            "n_tokens": np.diff(block.offsets),
            "n_known": np.add.reduceat(
                (block.word_ids < frequencies.n_words)[block.codes],
                starts,
                dtype=np.int64,
            ),
            "base_score": np.add.reduceat(
                np.log10(frequencies.probability(block.word_ids))[block.codes], starts
            ),
        }


def _build_local_packet(
    shard: int, table: Table, histograms: list[tuple[int, np.ndarray]]
) -> Columns:
    packet = (
        routing.encode_packet(shard, table)
        if len(table[0])
        else {"address": shard, "start": None, "rows": None}
    )
    return {
        name: [value]
        for name, value in {**packet, "is_kept": True, "censuses": histograms}.items()
    }


def _mark_outgoing_packets(packets: Columns) -> Columns:
    count = len(packets["address"])
    return {**packets, "is_kept": [False] * count, "censuses": [None] * count}


def _concat_tables(tables: Iterable[np.ndarray], rows: int) -> np.ndarray:
    return np.hstack([np.empty((rows, 0), np.int64), *tables])


def _aggregate_counts(table: Table) -> Table:
    """Sum the counts (row 0) of identical n-grams, grouping them by sorting on context word and hash."""
    counts, *ngrams = table
    hashes = reduce(hash_pairs, (words.view(np.uint64) for words in ngrams))
    order = np.argsort(ngrams[1].view(np.uint64) << 32 | hashes >> 32)
    ngrams = [words.take(order) for words in ngrams]
    starts = run_offsets(*ngrams)[:-1]
    return [
        np.add.reduceat(counts.take(order), starts, dtype=np.int64),
        *(words.take(starts) for words in ngrams),
    ]
