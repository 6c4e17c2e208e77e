"""A word-level probabilistic suffix tree language model, fitted and applied using DataFrames.

A state is a context of preceding words, and its parent is that context without its oldest word.
A state is kept only if its next-word distribution diverges from its parent's, or a descendant's
does (Ron, Singer and Tishby, "The Power of Amnesia"). Each token is scored in the longest kept
state that is a suffix of its history.

The tree has no size limit and is never broadcast: each block of documents looks up the entries it
needs in the tree's shards. Words and n-grams are keyed by 64-bit hashes. There is one key per token
and depth, so keys are packed into one row per shard for shuffling and storage.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, pmod, xxhash64
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from tidemark.errors import DefinitionError
from tidemark.functions.basics import named, union_all
from tidemark.llm.frames import repartition_if_small, store, stored_meanwhile
from tidemark.llm.key_filter import KeyFilter
from tidemark.llm.packed import (
    LOOKUP_REQUEST_SCHEMA,
    KeyIndex,
    partition_by_key_range,
    get_shard_start_keys,
    unpack_column,
    repartition_and_group,
    look_up_values,
    map_cogroups,
    map_rows,
    pack_row,
    pack,
    get_row_offsets,
    find_run_starts,
    sort_with_indices,
    sorted_distinct,
    reshard_rows,
)
from tidemark.llm.tasks import Batches, map_batches, chunk_texts
from tidemark.llm.words import GOLDEN_GAMMA, Words
from tidemark.shipping import shipping_own_code

# Approximate size of a scoring block. N-gram counting uses one shard per block.
TEXT_BYTES_PER_BLOCK = 8 << 20
# Keys are several times larger than their text, so the shuffle is split into passes.
PASSES = 4

_KEYS_PER_MERGE = 1 << 20
_ENTRIES_PER_SHARD = 1 << 18
_BLOCKS_PER_TASK = 4
_COUNTED_SHARDS_PER_TASK = 12
_MAX_FILTERED_SEQUENCES = 1 << 21
_TEXT_BYTES_PER_CHUNK = 1 << 18
# Bits in a lookup prefix beyond those needed to index the entries, to keep false positives rare.
_SPARE_BITS = 5
_END_TOKEN = np.uint64(1)
_COUNTS_SCHEMA = "shard long, depth long, size long, total long, key binary, context binary, n binary"
_STATES_SCHEMA = (
    "shard long, log_escape binary, parent binary, sender long, is_state binary"
)
_ENTRIES_SCHEMA = (
    "shard long, depth long, size long, key binary, n binary, log_escape binary"
)
_LOOKUP_RESULTS_SCHEMA = f"{LOOKUP_REQUEST_SCHEMA}, n binary, log_escape binary"
_SCORE_TYPES = {
    "n_tokens": LongType(),
    "n_known": LongType(),
    "base_score": DoubleType(),
    "score": DoubleType(),
}


@dataclass(frozen=True)
class SuffixTreeConfig:
    """Pruning and smoothing parameters for a suffix tree.

    The root adds `smoothing` to the count of each word and of a single unknown word. Every other
    state stores the successors seen at least `min_count` times, subtracts `discount` from their
    counts, and backs off to its parent to distribute the remaining probability mass. A state
    diverges if it improves the training log-likelihood over its parent by at least `min_gain` nats
    per stored successor. By default, every n-gram that occurs more than once is tested.
    """

    max_depth: int = 3
    min_count: int = 2
    min_gain: float = 3.0
    discount: float = 0.75
    smoothing: float = 0.1

    def __post_init__(self):
        if (
            self.max_depth < 1
            or self.smoothing <= 0
            or not 0 < self.discount < self.min_count
        ):
            raise DefinitionError(
                f"these rules give no probability distribution: {self}"
            )


@dataclass(frozen=True)
class SuffixTree:
    """A fitted tree, with its total (`tokens`) and `distinct` training token counts."""

    packed_entries: DataFrame
    shards: int
    tokens: int
    distinct: int
    rules: SuffixTreeConfig

    @property
    def entries(self) -> DataFrame:
        """The `key`, `depth` and count `n` of each word, state and stored state-successor pair.

        States also have `log_escape`, the log10 backoff weight for their parent's probabilities.
        """
        schema = "key long, depth long, n long, log_escape double"
        return map_rows(self.packed_entries, _unpack_entries, schema)

    def score(
        self, docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Score each row, returning only its id and four metrics.

        `n_tokens` counts the words plus the end token, and `n_known` counts those seen in training.
        `score` is the log10 probability of the whole text, and `base_score` is the same under the
        root (unigram) model. Null is treated as an empty text, which has only the end token.
        Duplicate rows each produce an output row.
        """
        texts = docs.select(named(id_column), named(text_column)).toDF("id", "text")
        passes = _plan_passes(texts)
        sizes = dict(self.packed_entries.groupBy("depth").sum("size").collect())
        min_shards = min(
            math.ceil(sum(sizes.values()) / _ENTRIES_PER_SHARD), self.shards
        )
        shards = max(len(passes[0]), min_shards)
        text_tasks = _task_count(texts, len(passes[0]), _BLOCKS_PER_TASK)
        tree_tasks = max(_task_count(texts, shards), text_tasks)
        ngram_filter = None
        if (
            sum(size for depth, size in sizes.items() if depth)
            < _MAX_FILTERED_SEQUENCES
        ):
            ngram_filter = KeyFilter.of(self.entries.where("depth > 0").select("key"))
        root_total = _smoothed_root_total(self.tokens, self.distinct, self.rules)
        scorer = _Scorer(self.rules, root_total, ngram_filter, shards)

        entries = reshard_rows(self.packed_entries, self.shards, shards)
        schema = StructType(
            [
                texts.schema["id"],
                *(StructField(*field) for field in _SCORE_TYPES.items()),
            ]
        )
        texts = texts.withColumn(
            "block", pmod(xxhash64("id", "text"), lit(passes[-1].stop))
        )

        def score_blocks(blocks: range) -> DataFrame:
            pass_texts = texts.where(col("block").between(blocks[0], blocks[-1]))
            by_block = repartition_and_group(pass_texts, text_tasks, "block")
            with shipping_own_code():
                requests = by_block.applyInArrow(
                    lambda rows: scorer.ask(rows), LOOKUP_REQUEST_SCHEMA
                )
            by_shard = (
                repartition_and_group(df, tree_tasks, "shard")
                for df in (requests, entries)
            )
            look_up = partial(_answer, dropped_bits=scorer.dropped_bits)
            responses = repartition_and_group(
                map_cogroups(*by_shard, look_up, _LOOKUP_RESULTS_SCHEMA),
                text_tasks,
                "sender",
            )
            return map_cogroups(by_block, responses, scorer.score, schema)

        scores = union_all([store(score_blocks(blocks), "scores") for blocks in passes])
        return scores.withColumnRenamed("id", id_column)


def fit_suffix_tree(
    docs: DataFrame,
    *,
    text_column: str = "text",
    rules: SuffixTreeConfig = SuffixTreeConfig(),
) -> SuffixTree:
    """Fit a suffix tree using exact n-gram counts over the full text of every row.

    Texts are split on ASCII whitespace, with A-Z lower-cased. An end token is appended, which also
    serves as the context of the first word. Null is treated as an empty text, and duplicate rows
    each count. If the input is empty, the root contains only the unknown word.
    """
    texts = repartition_if_small(docs.select(named(text_column).alias("text")))
    passes = _plan_passes(texts)
    shards = passes[-1].stop
    with ExitStack() as temp_tables:

        def store_temp(rows: DataFrame, label: str, *partition_by: str) -> DataFrame:
            return temp_tables.enter_context(
                stored_meanwhile(rows, label, *partition_by)
            )

        pass_counts = [
            store_temp(_count(texts, rules, part, shards), "counts", "depth")
            for part in passes
        ]
        counts = union_all(pass_counts).coalesce(_task_count(texts, shards))
        unigram_stats = counts.where("depth = 0").agg(F.sum("total"), F.sum("size"))
        n_tokens, vocab_size = (value or 0 for value in unigram_stats.first())
        levels = [
            counts.where(col("depth") == depth).select("shard", "key", "context", "n")
            for depth in range(rules.max_depth + 1)
        ]
        root_total = _smoothed_root_total(n_tokens, vocab_size, rules)

        def with_suffix_counts(depth: int) -> DataFrame:
            if not depth:
                return levels[0]
            suffix_counts = _get_suffix_counts(levels[depth], levels[depth - 1], shards)
            return _union_shard_tables(
                levels[depth], store_temp(suffix_counts, "suffix-counts")
            )

        # Prune bottom-up, because keeping a state requires keeping its parent.
        entries, successors, parents = [], with_suffix_counts(rules.max_depth), []
        for depth in range(rules.max_depth, 0, -1):
            contexts = with_suffix_counts(depth - 1)
            sums = _group_by_shard(
                _aggregate_successors(successors, depth, rules, shards), shards
            )
            select_states = partial(
                _select_states, depth=depth, rules=rules, root=root_total, shards=shards
            )
            candidates = _group_by_shard(
                _union_shard_tables(contexts, *parents), shards
            )
            states = store_temp(
                map_cogroups(candidates, sums, select_states, _STATES_SCHEMA), "states"
            )
            state_flags = states.select("shard", "sender", "is_state").dropna()
            level_entries = _build_entries(
                _union_shard_tables(successors, state_flags), depth, shards
            )
            entries.append(store(level_entries, "suffix-tree"))
            successors = _union_shard_tables(
                contexts, states.select("shard", "log_escape").dropna()
            )
            parents = [states.select("shard", "parent").dropna()]
        entries.append(store(_build_entries(successors, 0, shards), "suffix-tree"))
    return SuffixTree(union_all(entries), shards, n_tokens, vocab_size, rules)


def _plan_passes(texts: DataFrame) -> list[range]:
    """Return the range of blocks or shards for each pass, with at least one per core."""
    total_bytes = (
        texts.agg(F.sum(coalesce(octet_length("text"), lit(0)) + 16)).first()[0] or 1
    )
    cores = texts.sparkSession.sparkContext.defaultParallelism
    blocks = math.ceil(total_bytes / TEXT_BYTES_PER_BLOCK)
    passes = min(blocks, PASSES)
    per_pass = max(math.ceil(blocks / passes), cores)
    return [
        range(*bounds) for bounds in pairwise(range(0, passes * per_pass + 1, per_pass))
    ]


def _smoothed_root_total(
    n_tokens: int, vocab_size: int, rules: SuffixTreeConfig
) -> float:
    return n_tokens + rules.smoothing * (vocab_size + 1)


def _task_count(
    rows: DataFrame, shards: int, per_task: int = _COUNTED_SHARDS_PER_TASK
) -> int:
    """Return a multiple of the core count that gives each task about `per_task` shards or blocks."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return cores * max(round(shards / per_task / cores), 1)


def _group_by_shard(rows: DataFrame, shards: int) -> GroupedData:
    return repartition_and_group(rows, _task_count(rows, shards), "shard")


def _union_shard_tables(*tables: DataFrame) -> DataFrame:
    """Union tables that hold different columns of the same shards, for grouping by shard."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def _count(
    texts: DataFrame, rules: SuffixTreeConfig, part: range, shards: int
) -> DataFrame:
    """Count all words, and n-grams seen at least `min_count` times, for the shards in `part`.

    Returns one row per shard and depth, holding n-grams of depth + 1 tokens. `context` is the
    n-gram without its last token.
    """

    def merge_and_filter_counts(rows):
        shard = rows["shard"][0].as_py()
        depth = rows["depth"][0].as_py()
        keys, order = sort_with_indices(unpack_column(rows, "key"))
        counts = unpack_column(rows, "n", np.int64)
        run_bounds = np.append(find_run_starts(keys), len(keys))
        counts = (
            counts.astype(np.min_scalar_type(counts.max()))
            .take(order)
            .cumsum(dtype=np.int64)
        )
        counts = np.diff(counts.take(run_bounds[1:] - 1), prepend=0)
        frequent = np.flatnonzero(counts >= (rules.min_count if depth else 1))
        run_starts = run_bounds[frequent]
        counts = counts[frequent]
        contexts = unpack_column(rows, "context")[order[run_starts]]
        columns = {"key": keys[run_starts], "context": contexts, "n": counts}
        return pack_row(
            shard=shard, depth=depth, size=len(counts), total=counts.sum(), **columns
        )

    count_ngrams = partial(
        _count_sequences_by_shard, max_depth=rules.max_depth, part=part, shards=shards
    )
    schema = "shard long, key binary, context binary, n binary, depth long"
    partial_counts = map_batches(texts, count_ngrams, schema)
    tasks = _task_count(texts, len(part), per_task=2)
    with shipping_own_code():
        return repartition_and_group(
            partial_counts, tasks, "shard", "depth"
        ).applyInArrow(merge_and_filter_counts, _COUNTS_SCHEMA)


def _get_suffix_counts(
    ngrams: DataFrame, lower_order: DataFrame, shards: int
) -> DataFrame:
    """Look up the count of each n-gram's suffix (the n-gram without its first token)."""
    lookup_table = lower_order.select("shard", "key", col("n").alias("value"))
    tasks = _task_count(ngrams, shards)
    suffix_counts = look_up_values(
        ngrams.drop("n"), _get_suffix_keys, lookup_table, shards, tasks
    )
    return suffix_counts.toDF("shard", "suffix_n")


def _aggregate_successors(
    successors: DataFrame, depth: int, rules: SuffixTreeConfig, shards: int
) -> DataFrame:
    """Pre-aggregate each shard's successors by context and route the sums to the context's shard."""

    def sum_by_context(rows):
        counts, suffix_counts = (
            unpack_column(rows, name, np.int64) for name in ("n", "suffix_n")
        )
        # Only a hash collision can make a suffix's count lower than its n-gram's.
        suffix_counts = np.maximum(suffix_counts, counts)
        discounted = counts - rules.discount
        terms = {
            "listed": np.ones_like(counts),
            "n": counts,
            "suffix_n": suffix_counts,
            "log_ratios": discounted
            * np.log(
                discounted / (suffix_counts + _parent_count_adjustment(depth, rules))
            ),
        }
        contexts, order = sort_with_indices(unpack_column(rows, "context"))
        run_starts = find_run_starts(contexts)
        sums = {
            name: np.add.reduceat(values[order], run_starts)
            for name, values in terms.items()
        }
        return partition_by_key_range(
            contexts[run_starts], shards, sender=rows["shard"][0].as_py(), **sums
        )

    schema = f"{LOOKUP_REQUEST_SCHEMA}, listed binary, n binary, suffix_n binary, log_ratios binary"
    with shipping_own_code():
        return _group_by_shard(
            successors.drop("key", "log_escape"), shards
        ).applyInArrow(sum_by_context, schema)


def _select_states(
    rows: pa.Table,
    sums: pa.Table,
    depth: int,
    rules: SuffixTreeConfig,
    root: float,
    shards: int,
) -> pa.Table:
    """Select a shard's contexts that diverge from their parents or are the `parent` of a state.

    A state's gain is its count times the Kullback-Leibler divergence from its parent. The output
    has three kinds of rows: log backoff weights for this shard (NaN for pruned contexts), parent
    keys routed to their own shards, and `is_state` flags for each shard that sent partial sums.
    """
    keys, sums = unpack_column(rows, "key"), sums.sort_by("sender")
    context_indices = KeyIndex(keys).places(unpack_column(sums, "key"))
    bins = context_indices + 1
    candidates = np.flatnonzero(np.bincount(bins)[1:])

    def sum_by_context(name: str, dtype: type = np.int64) -> np.ndarray:
        return np.bincount(bins, unpack_column(sums, name, dtype))[candidates + 1]

    n_successors = sum_by_context("listed")
    total = unpack_column(rows, "n", np.int64)[candidates]
    successor_mass = sum_by_context("n") - n_successors * rules.discount
    parent_mass = sum_by_context("suffix_n") + n_successors * _parent_count_adjustment(
        depth, rules
    )
    parent_total = unpack_column(rows, "suffix_n")[candidates] if depth > 1 else root
    escape_mass = total - successor_mass
    escape = (escape_mass / total) / ((parent_total - parent_mass) / parent_total)
    gain = sum_by_context("log_ratios", np.float64) + successor_mass * np.log(
        parent_total / total
    )
    is_selected = gain + escape_mass * np.log(escape) >= rules.min_gain * n_successors
    if depth < rules.max_depth:
        is_selected |= (
            KeyIndex(sorted_distinct(unpack_column(rows, "parent"))).places(
                keys[candidates]
            )
            >= 0
        )

    states = candidates[is_selected]
    log_escapes = np.full(len(keys) + 1, np.nan)
    log_escapes[states] = np.log10(escape[is_selected])
    is_state = np.isfinite(log_escapes)
    shard = rows["shard"][0].as_py()
    state_flags = {
        "shard": sums["sender"],
        "sender": np.full(len(sums), shard),
        "is_state": pack(is_state[context_indices], get_row_offsets(sums, "key")),
    }
    results = [
        pack_row(shard=shard, log_escape=log_escapes[:-1]),
        partition_by_key_range(
            sorted_distinct(_get_suffix_keys(rows)[states]), shards
        ).rename_columns(["shard", "parent"]),
        pa.table(state_flags),
    ]
    return pa.concat_tables(results, promote_options="default").combine_chunks()


def _parent_count_adjustment(depth: int, rules: SuffixTreeConfig) -> float:
    return rules.smoothing if depth == 1 else -rules.discount


def _build_entries(ngrams: DataFrame, depth: int, shards: int) -> DataFrame:
    """Keep all words at depth 0, or else the n-grams that are states or whose contexts are."""

    def filter_entries(rows):
        keys = unpack_column(rows, "key")
        is_successor = np.ones(len(keys), bool)
        log_escapes = np.full(len(keys), np.nan)
        if "log_escape" in rows.column_names:
            log_escapes = unpack_column(rows, "log_escape", np.float64)
        if depth:
            contexts, order = sort_with_indices(unpack_column(rows, "context"))
            is_state = unpack_column(
                rows.select(["sender", "is_state"]).sort_by("sender"), "is_state"
            )
            is_successor[order] = np.repeat(
                is_state, np.diff(find_run_starts(contexts), append=len(keys))
            )
        selected = np.flatnonzero(is_successor | ~np.isnan(log_escapes))
        columns = {
            "key": keys[selected],
            "n": unpack_column(rows, "n")[selected],
            "log_escape": log_escapes[selected],
        }
        return pack_row(
            shard=rows["shard"][0].as_py(), depth=depth, size=len(selected), **columns
        )

    with shipping_own_code():
        return _group_by_shard(ngrams.drop("suffix_n"), shards).applyInArrow(
            filter_entries, _ENTRIES_SCHEMA
        )


def _unpack_entries(row: pa.Table) -> pa.Table:
    keys = unpack_column(row, "key", np.int64)
    columns = {
        "key": keys,
        "depth": pa.repeat(row["depth"][0], len(keys)),
        "n": unpack_column(row, "n", np.int64),
        "log_escape": pa.array(
            unpack_column(row, "log_escape", np.float64), from_pandas=True
        ),
    }
    return pa.table(columns)


@dataclass(frozen=True)
class _Tokens:
    """A chunk of tokenised texts. `keys[d]` hashes the d + 1 tokens ending at each position."""

    keys: list[np.ndarray]
    counts: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(
        cls, token_hashes: np.ndarray, counts: np.ndarray, max_depth: int
    ) -> _Tokens:
        keys = [token_hashes]
        for _ in range(max_depth):
            next_keys = _mix_context_hashes(
                np.concatenate([keys[-1][-1:], keys[-1][:-1]])
            )
            keys.append(np.add(next_keys, keys[-1], out=next_keys))
        return cls(keys, counts, np.cumsum(counts) - counts)

    def with_history(self, mask: np.ndarray, depth: int) -> np.ndarray:
        """Restrict `mask` to positions with at least `depth` preceding tokens in the same text.

        The end token before the first word counts as a preceding token.
        """
        mask = mask.copy()
        for offset in range(depth - 1):
            mask[self.starts[self.counts > offset] + offset] = False
        return mask


def _mix_context_hashes(contexts: np.ndarray) -> np.ndarray:
    mixed = contexts >> 29
    mixed ^= contexts
    return np.multiply(mixed, GOLDEN_GAMMA, out=mixed)


def _get_suffix_keys(rows: pa.Table) -> np.ndarray:
    """Recover each n-gram's suffix key, given that key = suffix key + mixed context hash."""
    return unpack_column(rows, "key") - _mix_context_hashes(
        unpack_column(rows, "context")
    )


def _iter_token_hash_chunks(
    texts: Iterable[pa.Array],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the token hashes and per-text token counts for each chunk of texts."""
    for column in texts:
        for chunk in chunk_texts(column, _TEXT_BYTES_PER_CHUNK):
            words = Words.of(column[chunk])
            yield np.insert(
                words.hashes(), words.firsts[1:], _END_TOKEN
            ), words.counts() + 1


def _count_sequences_by_shard(
    batches: Batches, max_depth: int, part: range, shards: int
) -> Batches:
    """Yield a task's partial n-gram counts for the shards in `part`. Unigrams have context 0."""
    buffers = [[] for _ in range(max_depth + 1)]
    sizes = [0] * (max_depth + 1)
    shard_bounds = [*get_shard_start_keys(shards).tolist(), 1 << 64]
    min_key = np.uint64(shard_bounds[part.start])
    max_key = np.uint64(shard_bounds[part.stop] - 1)

    def flush(depth: int) -> list[pa.RecordBatch]:
        keys, contexts = zip(*buffers[depth])
        buffers[depth], sizes[depth], keys = [], 0, np.concatenate(keys)
        keys, order = sort_with_indices(keys) if depth else (np.sort(keys), None)
        run_starts = find_run_starts(keys)
        contexts = (
            np.concatenate(contexts).take(order[run_starts])
            if depth
            else np.zeros_like(run_starts)
        )
        columns = {"context": contexts, "n": np.diff(run_starts, append=len(keys))}
        return partition_by_key_range(
            keys[run_starts], shards, **columns, depth=depth
        ).to_batches()

    for chunk in _iter_token_hash_chunks(batch[0] for batch in batches):
        tokens = _Tokens.of(*chunk, max_depth)
        for depth, keys in enumerate(tokens.keys):
            in_range = (min_key <= keys) & (keys <= max_key)
            ends = np.flatnonzero(tokens.with_history(in_range, depth))
            contexts = tokens.keys[depth - 1][ends - 1] if depth else None
            buffers[depth].append((keys[ends], contexts))
            sizes[depth] += len(ends)
            if sizes[depth] > _KEYS_PER_MERGE:
                yield from flush(depth)
    for depth, buffer in enumerate(buffers):
        if buffer:
            yield from flush(depth)


def _answer(questions: pa.Table, entries: pa.Table, dropped_bits: int) -> pa.Table:
    """Return all entries that match the key prefixes in each lookup request row, in order."""
    keys, order = sort_with_indices(unpack_column(entries, "key"))
    run_starts = find_run_starts(keys >> dropped_bits)
    runs = KeyIndex(keys[run_starts] >> dropped_bits).places(
        unpack_column(questions, "key")
    )
    hits = np.flatnonzero(runs >= 0)
    runs = runs[hits]
    sizes = np.diff(run_starts, append=len(keys))[runs]
    offsets = np.append(0, np.cumsum(sizes))
    key_indices = np.repeat(run_starts[runs] - offsets[:-1], sizes) + np.arange(
        offsets[-1]
    )
    row_offsets = offsets[hits.searchsorted(get_row_offsets(questions, "key"))]
    entry_indices = order[key_indices]
    columns = {
        "key": pack(keys[key_indices], row_offsets),
        "sender": questions["sender"],
        "n": pack(unpack_column(entries, "n")[entry_indices], row_offsets),
        "log_escape": pack(
            unpack_column(entries, "log_escape", np.float64)[entry_indices], row_offsets
        ),
    }
    return pa.table({"shard": questions["shard"], **columns})


@dataclass(frozen=True)
class _Scorer:
    """Scores a block of texts in two phases: `ask` builds lookup requests, `score` uses the results.

    Most of a block's n-grams are not in the tree, so requests carry only key prefixes. Responses
    carry full keys, which are matched exactly during scoring. For a small tree, the `sequences`
    filter avoids most lookups.
    """

    rules: SuffixTreeConfig
    root_total: float
    sequences: KeyFilter | None
    shards: int

    @property
    def dropped_bits(self) -> int:
        return min(
            64 - (self.shards * _ENTRIES_PER_SHARD).bit_length() - _SPARE_BITS, 32
        )

    def ask(self, block: pa.Table) -> pa.Table:
        prefixes = []
        dtype = np.uint32 if self.dropped_bits == 32 else np.uint64
        for tokens in self._steps(block):
            for depth, keys in enumerate(tokens.keys):
                is_candidate = np.ones(len(keys), bool)
                if depth and self.sequences is not None:
                    is_candidate = self.sequences.passes(keys)
                # N-grams must not span texts, whose order within a block is arbitrary.
                is_candidate = tokens.with_history(is_candidate, depth)
                prefixes.append(
                    (keys >> self.dropped_bits).astype(dtype, copy=False)[is_candidate]
                )
        sender = block["block"][0].as_py()
        return partition_by_key_range(
            sorted_distinct(*prefixes), self.shards, self.dropped_bits, sender=sender
        )

    def score(self, block: pa.Table, responses: pa.Table) -> pa.Table:
        responses = responses.sort_by("shard")
        discount = self.rules.discount
        index = KeyIndex(unpack_column(responses, "key"))
        # Keys missing from the tree get index -1, which selects the appended (0, NaN) sentinel.
        entry_stats = unpack_column(responses, "n", np.int64), unpack_column(
            responses, "log_escape", np.float64
        )
        entry_stats = np.column_stack([*map(np.append, entry_stats, (0, np.nan))])

        def score_chunk(tokens: _Tokens) -> list[np.ndarray]:
            entry_indices = index.places(tokens.keys[0])
            counts, log_escapes = entry_stats.take(entry_indices, axis=0).T.copy()
            is_known = counts > 0
            base_scores = np.log10((counts + self.rules.smoothing) / self.root_total)
            # Descend the tree at the positions whose history still matches a state.
            scores = base_scores.copy()
            in_state = np.ones(len(entry_indices), bool)
            for depth, keys in enumerate(tokens.keys[1:], 1):
                context_counts = counts
                context_log_escapes = log_escapes
                is_state = ~np.isnan(log_escapes)
                in_state &= tokens.with_history(np.roll(is_state, 1), depth)
                # An n-gram is in the tree only if its suffix is, and a state only if its parent is.
                needs_lookup = in_state & (entry_indices >= 0)
                if depth < self.rules.max_depth:
                    needs_lookup |= tokens.with_history(is_state, depth)
                lookup_positions = np.flatnonzero(needs_lookup)
                entry_indices = np.full(len(entry_indices), -1)
                entry_indices[lookup_positions] = index.places(keys[lookup_positions])
                counts, log_escapes = entry_stats.take(entry_indices, axis=0).T.copy()
                positions, hits = map(
                    np.flatnonzero, (in_state, in_state & (counts > discount))
                )
                scores[positions] += context_log_escapes[positions - 1]
                scores[hits] = np.log10(
                    (counts[hits] - discount) / context_counts[hits - 1]
                )
            per_token = is_known.astype(np.int64), base_scores, scores
            return [
                tokens.counts,
                *(np.add.reduceat(values, tokens.starts) for values in per_token),
            ]

        columns = map(np.concatenate, zip(*map(score_chunk, self._steps(block))))
        return pa.table([block["id"], *columns], ["id", *_SCORE_TYPES])

    def _steps(self, block: pa.Table) -> Iterator[_Tokens]:
        return (
            _Tokens.of(*chunk, self.rules.max_depth)
            for chunk in _iter_token_hash_chunks([block["text"]])
        )
