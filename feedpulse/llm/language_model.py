"""A Katz backoff n-gram model (Katz, 1987), fitted on a corpus and stored in partitioned tables.

    P(w | h) = d(c) * c / c(h)        if the n-gram hw was seen c > 0 times
             = weight(h) * P(w | h')  otherwise, where h' is h without its first word

``d`` is the Good-Turing discount, and ``weight(h)`` makes ``P(. | h)`` sum to exactly one. The
probability mass discounted from unigrams is assigned to unknown words. No pruning is applied.

A text is tokenized into words with A to Z lowercased, followed by an end token, which also pads the
context of the first words. The vocabulary, counts and weights are all distributed tables that grow
with the corpus; only a few counts of counts per order are collected to the driver.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, element_at, lit

from feedpulse.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    slices_by_weight,
)
from feedpulse.llm.columns import text_or_empty
from feedpulse.llm.exchange import (
    BLOCK_BYTES,
    CELL_SCHEMA,
    Blocks,
    BucketedKeys,
    partition_into_blocks,
    keys_in,
    lookup_keys,
    map_rows,
    compress_cells,
    sum_by_key,
    unpack_cell_values,
    cogroup_with_replies,
)
from feedpulse.llm.words import TokenizedTexts
from feedpulse.scratch import ScratchSpace, materialize, written

# Token ids. Unknown words get id 0, the default value for any lookup miss.
_END, _FIRST_WORD = 1, 2

# Additive smoothing constant for the unigram baseline.
_PSEUDO_COUNT = 0.1

_ENCODED_SCHEMA = """
    block int, doc_ids array<bigint>, trains array<boolean>, lengths array<bigint>,
    n_keys int, keys binary
"""
_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)


class KatzModel:
    """A fitted model stored under ``path``. ``n_tokens`` is the size of its training corpus."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        self._backoff = _KatzBackoff(
            [row.asDict() for row in self._read("summary").collect()]
        )
        self.order, self.n_tokens = self._backoff.order, self._backoff.n_tokens

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        path: str,
        order: int = 2,
        max_discounted: int = 5,
        block_bytes: int = BLOCK_BYTES,
    ) -> "KatzModel":
        """Count the n-grams in ``text`` up to ``order`` and write the model to a new directory.

        Counts above ``max_discounted`` are not discounted, nor are counts whose Good-Turing
        discount is not between 0 and 1. If this leaves a context with no mass for backoff, one
        unseen occurrence is added to it so that no token has zero probability.

        Null texts are treated as empty, duplicate rows are each counted, and other columns are
        ignored. A model fitted on an empty DataFrame has no vocabulary and scores every text as 0.
        """
        with ScratchSpace(docs.sparkSession) as scratch:
            texts = _prepare_texts(
                docs.select("text", lit(None).alias("doc_id")), lit(True)
            )
            return cls._fit(scratch, texts, path, order, max_discounted, block_bytes)[0]

    @classmethod
    def fit_and_score(
        cls,
        docs: DataFrame,
        is_training: Column,
        path: str,
        order: int = 2,
        max_discounted: int = 5,
        block_bytes: int = BLOCK_BYTES,
    ) -> tuple["KatzModel", DataFrame]:
        """:meth:`fit` on the rows where ``is_training`` is true, then :meth:`score` all rows."""
        with ScratchSpace(docs.sparkSession) as scratch:
            texts = _prepare_texts(docs, is_training)
            model, blocks = cls._fit(
                scratch, texts, path, order, max_discounted, block_bytes
            )
            return model, model._scores(blocks)

    def score(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
        """Compute the log10 probability of each full text, returning one row per input row.

        The output columns are ``doc_id``, ``score``, ``n_tokens``, ``n_known`` (tokens seen in
        training), ``perplexity`` and ``base_score`` (the score under an additively smoothed
        unigram model).

        Null texts are treated as empty and contain only the end token. Duplicate rows get the same
        score, ids may be null or duplicated, other columns are ignored, and empty input returns no
        rows.
        """
        blocks = partition_into_blocks(
            _prepare_texts(docs, lit(False)), block_bytes=block_bytes
        )
        encoded = _encode_blocks(
            blocks, self._read("vocabulary"), self._backoff.n_buckets
        )
        with ScratchSpace(self._spark) as scratch:
            return self._scores(scratch.store(encoded))

    @classmethod
    def _fit(
        cls,
        scratch: ScratchSpace,
        texts: DataFrame,
        path: str,
        order: int,
        max_discounted: int,
        block_bytes: int,
    ) -> tuple["KatzModel", DataFrame]:
        if order < 1:
            raise ValueError("the order must be at least 1")
        blocks = partition_into_blocks(texts, block_bytes=block_bytes)
        n_buckets = blocks.n

        def count_ngrams(block: pa.Table) -> Iterator[pa.Table]:
            train_mask = np.repeat(
                _flatten_lists(block["trains"]), _flatten_lists(block["lengths"])
            )
            ngrams = _extract_ngrams(block, order).compress(train_mask, axis=1)
            for n in range(1, order + 1):
                yield BucketedKeys(ngrams[-n:], n_buckets).cells(0, n, values=[None])

        vocabulary = _build_vocabulary(texts.where("trains"), n_buckets, block_bytes)
        encoded = scratch.store(
            _encode_blocks(blocks, written(vocabulary, f"{path}/vocabulary"), n_buckets)
        )
        counts = written(
            sum_by_key(map_rows(encoded, count_ngrams, CELL_SCHEMA), n_buckets),
            f"{path}/counts",
        )
        written(
            _summarize_ngram_counts(counts, order, n_buckets, max_discounted),
            f"{path}/summary",
        )
        model = cls(texts.sparkSession, path)
        for n in range(2, order + 1):
            written(model._context_table(n), f"{path}/contexts_{n}")
        return model, encoded

    def _scores(self, blocks: DataFrame) -> DataFrame:
        backoff = self._backoff

        def score_block(
            block: pa.Table, _: np.ndarray, lookup_results: dict
        ) -> pa.Table:
            lengths = _flatten_lists(block["lengths"]).to_numpy()
            word_counts = lookup_results[1][0]
            per_token = {
                "n_known": (word_counts > 0).astype(np.int64),
                "base_score": np.log10(backoff.additive_probability(word_counts)),
                "score": np.log10(backoff.probability(backoff.order, lookup_results)),
            }
            starts = lengths_to_offsets(lengths)[:-1]
            sums = {
                name: np.add.reduceat(values, starts)
                for name, values in per_token.items()
            }
            return pa.table(
                {
                    "doc_id": _flatten_lists(block["doc_ids"]),
                    "n_tokens": lengths,
                    **sums,
                }
            )

        def get_ngrams(block: pa.Table) -> np.ndarray:
            return _extract_ngrams(block, backoff.order)

        scores = materialize(
            self._evaluate(blocks, self.order, get_ngrams, score_block, _SCORES_SCHEMA)
        )
        return scores.withColumn(
            "perplexity", F.pow(10.0, -col("score") / col("n_tokens"))
        )

    def _read(self, table: str) -> DataFrame:
        return self._spark.read.parquet(f"{self._path}/{table}")

    def _context_table(self, n: int) -> DataFrame:
        """Compute each n-gram context's count and backoff weight, given the lower orders."""
        backoff = self._backoff

        def compute_context_stats(
            bucket: pa.Table, ngrams: np.ndarray, lookup_results: dict
        ) -> pa.Table:
            counts = unpack_cell_values(bucket)[0]
            reserved_mass = counts - backoff.discounted(n, counts)
            stats = [counts, reserved_mass, backoff.probability(n - 1, lookup_results)]
            return BucketedKeys(ngrams[:-1], backoff.n_buckets).cells(0, -n, stats)

        def compute_backoff_weights(sums: np.ndarray, _: int) -> np.ndarray:
            total, reserved_mass = _reserve_unseen_mass(sums[0], sums[1])
            lower_order_unseen_mass = np.maximum(1 - sums[2], np.finfo(float).eps)
            return np.stack([total, reserved_mass / total / lower_order_unseen_mass])

        buckets = self._read("counts").where(col("channel") == n)
        cells = self._evaluate(
            buckets, n - 1, keys_in, compute_context_stats, CELL_SCHEMA
        )
        return sum_by_key(cells, backoff.n_buckets, compute_backoff_weights)

    def _evaluate(
        self,
        blocks: DataFrame,
        n: int,
        get_ngrams: Callable[[pa.Table], np.ndarray],
        finalize: Callable[[pa.Table, np.ndarray, dict], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Look up counts and weights for each n-gram's last ``n`` words, then call ``finalize``."""
        backoff = self._backoff

        def build_requests(block: pa.Table) -> Iterator[pa.Table]:
            for channel, bucketed_keys in backoff.lookups(get_ngrams(block), n):
                yield bucketed_keys.cells(block["block"][0].as_py(), channel)

        def process_replies(block: pa.Table, replies: pa.Table) -> pa.Table:
            ngrams = get_ngrams(block)
            lookup_results = {
                channel: bucketed_keys.answers(
                    replies.filter(pc.equal(replies["channel"], channel))
                )
                for channel, bucketed_keys in backoff.lookups(ngrams, n)
            }
            return finalize(block, ngrams, lookup_results)

        contexts = (self._read(f"contexts_{order}") for order in range(2, n + 1))
        counts = self._read("counts").where(col("channel") <= n)
        lookup_table = reduce(lambda left, right: left.union(right), contexts, counts)
        requests = map_rows(blocks, build_requests, CELL_SCHEMA)
        replies = lookup_keys(
            requests,
            lookup_table,
            backoff.n_buckets,
            lambda channel: 1 if channel > 0 else 2,
        )
        return cogroup_with_replies(blocks, replies, process_replies, schema)


def good_turing_discounts(counts_of_counts: Iterable[int]) -> np.ndarray:
    """Compute Katz discounts from the numbers of n-grams seen 1, 2, ... k + 1 times.

    The result is indexed by count. Its last entry, 1, applies to all counts above k.
    """
    frequencies = np.array(list(counts_of_counts), float)
    mass = frequencies * np.arange(1, len(frequencies) + 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        cutoff_ratio = mass[-1] / mass[0]
        discounts = (mass[1:] / mass[:-1] - cutoff_ratio) / (1 - cutoff_ratio)
    return np.concatenate(
        [[1], np.where((discounts > 0) & (discounts < 1), discounts, 1), [1]]
    )


class _KatzBackoff:
    """Katz backoff parameters and formulas. Channel n holds n-grams, channel -n their contexts."""

    def __init__(self, summary: list[dict]):
        by_order = {row["n"]: row for row in summary}
        unigram_stats = by_order[1]
        self.order = len(summary)
        self.n_buckets = unigram_stats["n_buckets"]
        self.n_tokens = unigram_stats["n_tokens"]
        self._n_distinct = unigram_stats["n_distinct"]
        self._discounts = {
            n: good_turing_discounts(row["seen"]) for n, row in by_order.items()
        }
        low_counts = np.arange(1.0, len(unigram_stats["seen"]) + 1)
        reserved_mass = (low_counts - self.discounted(1, low_counts)) @ unigram_stats[
            "seen"
        ]
        self._total, self._freed = _reserve_unseen_mass(self.n_tokens, reserved_mass)

    def lookups(
        self, ngrams: np.ndarray, order: int
    ) -> Iterator[tuple[int, BucketedKeys]]:
        for n in range(1, order + 1):
            yield n, BucketedKeys(ngrams[-n:], self.n_buckets)
            if n > 1:
                yield -n, BucketedKeys(ngrams[-n:-1], self.n_buckets)

    def discounted(self, n: int, counts: np.ndarray) -> np.ndarray:
        return counts * self._discounts[n].take(counts.astype(np.int64), mode="clip")

    def probability(self, n: int, lookup_results: dict) -> np.ndarray:
        """Return each token's probability given the preceding ``n - 1`` tokens."""
        if n == 0:
            return self._freed / self._total
        counts = lookup_results[n][0]
        total, weight = lookup_results[-n] if n > 1 else (self._total, 1)
        backoff_prob = np.where(total > 0, weight, 1) * self.probability(
            n - 1, lookup_results
        )
        return np.where(
            counts > 0, self.discounted(n, counts) / np.maximum(total, 1), backoff_prob
        )

    def additive_probability(self, counts: np.ndarray) -> np.ndarray:
        return (counts + _PSEUDO_COUNT) / (
            self.n_tokens + _PSEUDO_COUNT * (self._n_distinct + 1)
        )


def _reserve_unseen_mass(
    total: np.ndarray, reserved_mass: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Add one unseen occurrence to each context for which discounting reserved no mass."""
    return total + (reserved_mass == 0), reserved_mass + (reserved_mass == 0)


def _prepare_texts(docs: DataFrame, is_training: Column) -> DataFrame:
    train_flag = is_training.eqNullSafe(True).alias("trains")
    return docs.select(
        col("doc_id").cast("bigint"), text_or_empty().alias("text"), train_flag
    )


def _bucket_words(
    texts: pa.ChunkedArray, n_buckets: int
) -> tuple[TokenizedTexts, BucketedKeys]:
    """Tokenize texts and identify each word by two hashes: a lookup key and a bucketing hash."""
    words = TokenizedTexts(texts, lower_case=True)
    keys, bucket_hashes = words.distinct_hashes()
    return words, BucketedKeys(keys[None], n_buckets, bucket_hashes)


def _build_vocabulary(texts: DataFrame, n_buckets: int, block_bytes: int) -> DataFrame:
    """Build the lookup table of word ids.

    Ids are assigned round-robin across buckets, most frequent words first, so they compress well.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = pa.chunked_array([batch["text"]])
            for chunk in slices_by_weight(
                pc.binary_length(column).to_numpy(), block_bytes
            ):
                words, bucketed_keys = _bucket_words(column[chunk], n_buckets)
                yield from bucketed_keys.cells(
                    0, values=[np.bincount(words.codes)]
                ).to_batches()

    def assign_ids(word_counts: np.ndarray, bucket: int) -> np.ndarray:
        ranks = np.argsort(np.argsort(-word_counts, kind="stable"))
        return (ranks * n_buckets + bucket + _FIRST_WORD).astype(float)

    return sum_by_key(
        texts.select("text").mapInArrow(count_words, CELL_SCHEMA), n_buckets, assign_ids
    )


def _encode_blocks(blocks: Blocks, vocabulary: DataFrame, n_buckets: int) -> DataFrame:
    """Encode documents as token ids, returning one row per block."""

    def build_requests(key: tuple, block: pa.Table) -> pa.Table:
        return _bucket_words(block["text"], n_buckets)[1].cells(key[0].as_py())

    def encode(block: pa.Table, replies: pa.Table) -> pa.Table:
        words, bucketed_keys = _bucket_words(block["text"], n_buckets)
        ids = bucketed_keys.answers(replies).ravel().astype(np.uint64)
        tokens = np.insert(ids[words.codes], words.offsets[1:], _END)
        n_docs = np.array([len(block)])
        n_tokens = np.array([len(tokens)], np.int32)
        return pa.table(
            {
                "block": block["block"][:1],
                "doc_ids": to_list_array(block["doc_id"].combine_chunks(), n_docs),
                "trains": to_list_array(block["trains"].combine_chunks(), n_docs),
                "lengths": to_list_array(words.lengths + 1, n_docs),
                "n_keys": n_tokens,
                "keys": compress_cells(tokens[None], n_tokens),
            }
        )

    requests = blocks.rows.groupBy("block").applyInArrow(build_requests, CELL_SCHEMA)
    return cogroup_with_replies(
        blocks.rows,
        lookup_keys(requests, vocabulary, n_buckets),
        encode,
        _ENCODED_SCHEMA,
    )


def _flatten_lists(lists: pa.ChunkedArray) -> pa.Array:
    return lists.combine_chunks().flatten()


def _extract_ngrams(block: pa.Table, order: int) -> np.ndarray:
    """Return a matrix with one column per token in the block: its context ids, then its own id."""
    tokens = keys_in(block)[0]
    lengths = _flatten_lists(block["lengths"]).to_numpy()
    positions = concat_ranges(np.zeros_like(lengths), lengths)
    lags = range(order - 1, -1, -1)
    return np.stack(
        [np.where(positions >= lag, np.roll(tokens, lag), _END) for lag in lags]
    )


def _summarize_ngram_counts(
    counts: DataFrame, order: int, n_buckets: int, max_discounted: int
) -> DataFrame:
    """Return one row per order ``n`` with its totals and its counts of counts (``seen``)."""
    low_counts = range(1, max_discounted + 2)

    def summarize_bucket(bucket: pa.Table) -> Iterator[pa.Table]:
        values = unpack_cell_values(bucket)[0].astype(np.int64)
        counts_of_counts = [np.count_nonzero(values == count) for count in low_counts]
        totals = {
            "n_tokens": [values.sum()],
            "n_distinct": [len(values)],
            "seen": [counts_of_counts],
        }
        yield pa.table({"n": bucket["channel"], **totals})

    def sum_or_zero(column):
        return coalesce(F.sum(column), lit(0))

    bucket_stats = map_rows(
        counts,
        summarize_bucket,
        "n int, n_tokens long, n_distinct long, seen array<long>",
    )
    orders = counts.sparkSession.range(1, order + 1).select(
        col("id").cast("int").alias("n")
    )
    return (
        bucket_stats.unionByName(orders, allowMissingColumns=True)
        .groupBy("n")
        .agg(
            lit(n_buckets).alias("n_buckets"),
            sum_or_zero("n_tokens").alias("n_tokens"),
            sum_or_zero("n_distinct").alias("n_distinct"),
            array(
                *(sum_or_zero(element_at("seen", count)) for count in low_counts)
            ).alias("seen"),
        )
    )
