"""Character language models with interpolated Kneser-Ney smoothing (Chen and Goodman 1998).

Text is lowercased and split into runs of letters and marks. Each letter, and the end of each run, is
predicted from the preceding letters in that run. Spark counts and smooths over all texts without
pruning. Tasks cache the most frequently used weights in sorted arrays and fetch the rest with a join.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerprep.llm.arrays import (
    BLOCK_BYTES,
    sizes_to_offsets,
    slice_by_size,
    iter_text_blocks,
)
from offerprep.llm.documents import sanitized_text
from offerprep.operators.joins import stack
from offerprep.storage.folders import materialize, materialize_step

# Bits per character under the lowest-order distribution, which is uniform over 2^16 symbols.
UNIFORM_BITS = 16
_SPACE = ord(" ")
# A context is keyed as an n-gram that ends in this Unicode noncharacter.
_WILDCARD = "\U0010ffff"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LEVELS_PER_DOUBLING = 64
# Blocks are batched into one weight lookup request until their pending rows and missing keys exceed this size.
REQUEST_BYTES = 16 << 20


class HashArray:
    """A map from 64-bit hashes to floats, backed by two arrays sorted by key."""

    def __init__(self, keys: np.ndarray, values: np.ndarray) -> None:
        order = np.argsort(keys)
        self._keys = keys[order]
        self._values = values[order].astype(np.float32)

    def get(self, keys: np.ndarray, default: float | np.ndarray) -> np.ndarray:
        if not len(self._keys):
            return np.full(len(keys), default)
        indices = np.searchsorted(self._keys, keys).clip(max=len(self._keys) - 1)
        return np.where(
            self._keys[indices] == keys, self._values[indices], default
        ).astype(np.float64)


class WeightKeys:
    """Lookup keys for a set of n-grams. ``distinct`` is sorted and deduplicated, for one lookup per key and model."""

    def __init__(self, ngrams: np.ndarray) -> None:
        contexts = ngrams.copy()
        contexts[:, -1] = ord(_WILDCARD)
        lengths = range(1, ngrams.shape[1] + 1)
        keys = np.array(
            [
                [hash_rows(rows[:, -length:]) for rows in (ngrams, contexts)]
                for length in lengths
            ]
        )
        encoded = pa.array(keys.ravel()).dictionary_encode()
        self.distinct, ranks = np.unique(
            encoded.dictionary.to_numpy(), return_inverse=True
        )
        # Indices into ``distinct`` of each n-gram suffix and its context, from the lowest order up.
        self.places = ranks[encoded.indices.to_numpy()].reshape(keys.shape)


class CharacterModel:
    """Discounted n-gram probabilities and context backoff weights, split across one or more lookup tables."""

    def __init__(self, *weight_arrays: HashArray) -> None:
        self._parts = weight_arrays

    def bits(self, keys: WeightKeys) -> np.ndarray:
        """Return the negative log2 probability of each n-gram's last character given its context."""
        weights = np.nan
        for weight_array in self._parts:
            weights = weight_array.get(keys.distinct, weights)
        discounted_probs = np.nan_to_num(weights, nan=0.0)
        backoff_weights = np.nan_to_num(weights, nan=1.0)
        probability = 2.0**-UNIFORM_BITS
        for suffixes, contexts in keys.places:
            probability = (
                discounted_probs[suffixes] + backoff_weights[contexts] * probability
            )
        return -np.log2(probability)


class TextNgrams:
    """The deduplicated n-grams of a block of texts. Each distinct word is processed only once.

    ``grams`` has one row of code points per n-gram. Spaces pad the start of a run and mark its end.
    """

    def __init__(self, texts: pa.Array, order: int) -> None:
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        self._texts = len(texts)
        self._text_of = pc.list_parent_indices(word_lists).to_numpy()
        self._words = len(words.dictionary)
        self._word_of = words.indices.to_numpy()
        self._spellings = words.dictionary

        runs = pc.replace_substring_regex(
            pc.utf8_lower(words.dictionary), r"[^\pL\pM]+", " "
        )
        code_points = np.frombuffer(
            (" " * order + " ".join([*runs.to_pylist(), ""])).encode("utf-32-le"),
            np.uint32,
        )
        columns = [code_points[order:], code_points[order - 1 : -1]]
        for lag in range(2, order):
            columns.append(
                np.where(
                    columns[-1] == _SPACE, columns[-1], code_points[order - lag : -lag]
                )
            )
        is_predicted = (columns[0] != _SPACE) | (columns[1] != _SPACE)
        ngrams = np.stack(
            [column[is_predicted] for column in reversed(columns[:order])], axis=1
        )
        word_ids = np.repeat(
            np.arange(self._words, dtype=np.int32), pc.utf8_length(runs).to_numpy() + 1
        )

        encoded = pa.array(hash_rows(ngrams)).dictionary_encode()
        self._owner = word_ids[is_predicted]
        self._gram_of = encoded.indices.to_numpy()
        unique_indices = np.empty(len(encoded.dictionary), np.int64)
        unique_indices[self._gram_of] = np.arange(len(ngrams))
        self.grams = ngrams[unique_indices]

    def counts(self) -> np.ndarray:
        """Return the number of occurrences of each n-gram."""
        word_counts = np.bincount(self._word_of, minlength=self._words)
        return np.bincount(
            self._gram_of, word_counts[self._owner], len(self.grams)
        ).astype(np.int64)

    def sums(
        self, values: np.ndarray, word_mask: np.ndarray | bool = True
    ) -> np.ndarray:
        """Sum the n-gram values for each text, optionally only over the words in ``word_mask``."""
        word_sums = (
            np.bincount(self._owner, values[self._gram_of], self._words) * word_mask
        )
        return np.bincount(self._text_of, word_sums[self._word_of], self._texts)

    def words_with(self, ngram_mask: np.ndarray) -> np.ndarray:
        """Return a mask of the distinct words that contain any n-gram in ``ngram_mask``."""
        return (
            np.bincount(self._owner[ngram_mask[self._gram_of]], minlength=self._words)
            > 0
        )

    def reduced_to(self, word_mask: np.ndarray) -> pa.Array:
        """Return each text filtered to the words in ``word_mask``."""
        is_selected = word_mask[self._word_of]
        offsets = sizes_to_offsets(
            np.bincount(self._text_of[is_selected], minlength=self._texts)
        ).astype(np.int32)
        return pc.binary_join(
            pa.ListArray.from_arrays(
                offsets, self._spellings.take(self._word_of[is_selected])
            ),
            " ",
        )


class CharacterModels:
    """A set of models, selected by id from the output of ``compute_smoothed_weights``.

    Each task caches at most ``max_ngrams`` weights. This limit affects the size of the join, never the results.
    """

    def __init__(
        self, weights: DataFrame, model_ids: Sequence[int], order: int, max_ngrams: int
    ) -> None:
        selected_df = weights.filter(F.col("model").isin(list(model_ids)))
        usage_level = 1 + F.floor(_LEVELS_PER_DOUBLING * F.log2("uses"))
        cumulative_size, cutoff = 0, 0
        # Usage counts fit in 63 bits, so this collects at most about 4,000 levels.
        for level, size in sorted(
            selected_df.groupBy(usage_level).count().collect(), reverse=True
        ):
            cumulative_size += size
            if cumulative_size > max_ngrams:
                cutoff = level
                break
        self._rest = selected_df.filter(usage_level <= cutoff).drop("uses")
        self._scorer = _Scorer(
            selected_df.filter(usage_level > cutoff).drop("uses").toArrow(),
            model_ids,
            order,
            not cutoff,
        )

    def cross_entropies(self, texts_df: DataFrame, tag: Column) -> DataFrame:
        """Score each text, returning ``tag``, ``has_letter``, ``symbols`` and each model's ``bits`` per symbol."""
        scorer = self._scorer
        tagged_df = texts_df.select(tag.alias("tag"), sanitized_text().alias("text"))
        schema = f"tag {dict(tagged_df.dtypes)['tag']}, has_letter boolean, symbols long, bits array<double>"
        scored_df = tagged_df.mapInArrow(
            scorer.begin, f"{schema}, request long, rest string, wanted long"
        )
        if not scorer.holds_all:
            partial_df = materialize(scored_df)
            missing_keys_df = partial_df.filter("wanted IS NOT NULL").selectExpr(
                "request AS asker", "wanted AS key"
            )
            weight_groups = missing_keys_df.join(self._rest, "key").groupBy("asker")
            pending_groups = partial_df.filter("length(rest) > 0").groupBy("request")
            completed_df = pending_groups.cogroup(weight_groups).applyInArrow(
                lambda pending, fetched: scorer.finish(pending, fetched), schema
            )
            scored_df = stack(partial_df.filter("length(rest) = 0"), completed_df)
        bits_per_symbol = "transform(bits, cost -> cost / greatest(symbols, 1)) AS bits"
        return scored_df.selectExpr("tag", "has_letter", "symbols", bits_per_symbol)


class _Scorer:
    """Scores texts in two passes: first with the weights cached in every task, then with those fetched by a join."""

    def __init__(
        self,
        weights: pa.Table,
        model_ids: Sequence[int],
        order: int,
        is_fully_cached: bool,
    ) -> None:
        self._numbers = model_ids
        self._order = order
        self.holds_all = is_fully_cached
        self._held = build_weight_arrays(weights, model_ids)
        self._request_bytes = REQUEST_BYTES
        keys = (
            np.empty(0, np.uint64)
            if is_fully_cached
            else np.unique(weights["key"].to_numpy().view(np.uint64))
        )
        self._held_keys = HashArray(keys, np.ones(len(keys)))

    def begin(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield partial scores from cached weights, with unscored words in ``rest`` (never larger than the text).

        Multiple blocks share one ``request``, which ends with a row for each missing key, stored in ``wanted``.
        """
        request = TaskContext.get().partitionId() << 32
        pending_bytes = 0
        missing_keys = np.empty(0, np.uint64)
        for batch in batches:
            for block_slice in slice_by_size(
                pc.binary_length(batch["text"]).to_numpy(), BLOCK_BYTES
            ):
                scores, keys = self._begin_block(batch[block_slice], request)
                yield from scores.to_batches()
                pending_bytes = pending_bytes + scores.nbytes
                missing_keys = pc.unique(
                    np.concatenate([missing_keys, keys])
                ).to_numpy()
                if pending_bytes + missing_keys.nbytes > self._request_bytes:
                    yield from _build_request_batches(
                        scores.schema, request, missing_keys
                    )
                    request = request + 1
                    pending_bytes = 0
                    missing_keys = missing_keys[:0]
                pa.default_memory_pool().release_unused()
        if len(missing_keys):
            yield from _build_request_batches(scores.schema, request, missing_keys)

    def finish(self, pending: pa.Table, fetched: pa.Table) -> pa.Table:
        """Score a request's ``rest`` words using the fetched weights and add the result to the partial scores."""
        models = list(
            map(CharacterModel, self._held, build_weight_arrays(fetched, self._numbers))
        )
        extra_bits = []
        for texts in iter_text_blocks([pending["rest"].combine_chunks()]):
            block = TextNgrams(texts, self._order)
            keys = WeightKeys(block.grams)
            extra_bits.append(
                np.stack([block.sums(model.bits(keys)) for model in models], axis=1)
            )
        bits = pc.list_flatten(pending["bits"]).to_numpy().reshape(
            len(pending), -1
        ) + np.concatenate(extra_bits)
        return pending.select(["tag", "has_letter", "symbols"]).append_column(
            "bits", _to_list_array(bits)
        )

    def _begin_block(
        self, rows: pa.RecordBatch, request: int
    ) -> tuple[pa.Table, np.ndarray]:
        """Return the partial scores for a block of texts and the keys missing from the task's cache."""
        block = TextNgrams(rows["text"], self._order)
        keys = WeightKeys(block.grams)
        is_missing = self._held_keys.get(keys.distinct, float(self.holds_all)) == 0
        is_pending = block.words_with(is_missing[keys.places].any(axis=(0, 1)))
        bits = np.empty((len(rows), len(self._held)))
        for index, cached_weights in enumerate(self._held):
            bits[:, index] = block.sums(
                CharacterModel(cached_weights).bits(keys), ~is_pending
            )
        scores = pa.table(
            {
                "tag": rows["tag"],
                "has_letter": pc.match_substring_regex(rows["text"], r"\pL"),
                "symbols": block.sums(np.ones(len(block.grams))).astype(np.int64),
                "bits": _to_list_array(bits),
                "request": np.full(len(rows), request),
                "rest": block.reduced_to(is_pending),
                "wanted": pa.nulls(len(rows), pa.int64()),
            }
        )
        return scores, keys.distinct[is_missing]


def hash_rows(code_points: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(code_points), np.uint64)
    for column in code_points.T:
        hashes = (hashes ^ (hashes >> np.uint64(29)) ^ column) * _HASH_MULTIPLIER
    return hashes


def build_weight_arrays(weights: pa.Table, model_ids: Sequence[int]) -> list[HashArray]:
    """Build one ``HashArray`` per model id from the output of ``compute_smoothed_weights``."""
    models, keys, values = (
        weights[name].to_numpy() for name in ("model", "key", "weight")
    )
    return [
        HashArray(keys[models == model_id].view(np.uint64), values[models == model_id])
        for model_id in model_ids
    ]


def count_ngrams(texts_df: DataFrame, order: int) -> DataFrame:
    """Return partial counts (``model``, ``gram``, ``count``) of the n-grams in each model's ``text`` rows."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for model in batch["model"].unique():
                for texts in iter_text_blocks(
                    [batch["text"].filter(pc.equal(batch["model"], model))]
                ):
                    block = TextNgrams(texts, order)
                    ngrams = pa.array(
                        block.grams.view(f"U{order}").ravel(), pa.string()
                    )
                    columns = {
                        "model": pa.repeat(model, len(ngrams)),
                        "gram": ngrams,
                        "count": block.counts(),
                    }
                    yield from pa.table(columns).to_batches()

    return texts_df.select("model", "text").mapInArrow(
        count_partition, "model int, gram string, count long"
    )


def compute_smoothed_weights(counts_df: DataFrame, order: int) -> DataFrame:
    """Return a materialized table with the ``key`` and ``weight`` of every n-gram and context of each ``model``.

    The weight is the discounted probability for an n-gram and the backoff weight for a context.
    ``uses`` is the key's total number of occurrences across the texts of all models.
    """

    @F.arrow_udf("long")
    def hash_ngrams(ngrams: pa.Array) -> pa.Array:
        # Left-padding with zeros does not change the hash.
        padded = "".join(pc.utf8_lpad(ngrams, order, "\0").to_pylist()).encode(
            "utf-32-le"
        )
        return pa.array(
            hash_rows(np.frombuffer(padded, np.uint32).reshape(-1, order)).view(
                np.int64
            )
        )

    def build_weights() -> DataFrame:
        adjusted_df = materialize(_smoothing_counts(counts_df, order))
        n1, n2 = (F.count_if(F.col("count") == frequency) + 1 for frequency in (1, 2))
        discounts_df = adjusted_df.groupBy("model", "order").agg(
            (n1 / (n1 + 2 * n2)).alias("discount")
        )
        ngrams_df = adjusted_df.join(F.broadcast(discounts_df), ["model", "order"])
        discounted_df = ngrams_df.selectExpr(
            "model", "gram", "(count - discount) / total AS weight", "uses"
        )
        contexts_df = ngrams_df.withColumn(
            "gram", F.expr(f"left(gram, length(gram) - 1) || '{_WILDCARD}'")
        )
        backoff_df = contexts_df.groupBy("model", "gram").agg(
            F.expr("count(*) * first(discount / total) AS weight"),
            F.expr("sum(uses) AS uses"),
        )
        keyed_df = stack(discounted_df, backoff_df).withColumn(
            "key", hash_ngrams("gram")
        )
        return keyed_df.selectExpr(
            "model",
            "key",
            "float(weight) AS weight",
            "sum(uses) OVER (PARTITION BY key) AS uses",
        )

    return materialize_step(counts_df.sparkSession, build_weights)


def _build_request_batches(
    schema: pa.Schema, request: int, keys: np.ndarray
) -> list[pa.RecordBatch]:
    rows = pa.table(
        {"request": np.full(len(keys), request), "wanted": keys.view(np.int64)}
    )
    return pa.concat_tables(
        [schema.empty_table(), rows], promote_options="default"
    ).to_batches()


def _to_list_array(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel()
    )


def _smoothing_counts(counts_df: DataFrame, order: int) -> DataFrame:
    """Return n-grams of every ``order`` with their adjusted ``count``, context ``total`` and raw count ``uses``.

    Lower orders use continuation counts: the number of distinct characters seen before the
    n-gram. N-grams at the start of a run have no preceding character, so they keep their raw counts.
    """
    highest_order_df = materialize(
        counts_df.groupBy("model", "gram").agg(F.expr("sum(count) AS count"))
    )
    counts_by_order = [highest_order_df.withColumn("uses", F.col("count"))]
    agg_exprs = [
        F.expr("sum(if(gram LIKE ' _%', count, 1)) AS count"),
        F.expr("sum(uses) AS uses"),
    ]
    for _ in range(order - 1):
        lower_order_df = counts_by_order[-1].withColumn(
            "gram", F.expr("substr(gram, 2)")
        )
        counts_by_order.append(lower_order_df.groupBy("model", "gram").agg(*agg_exprs))
    context_window = Window.partitionBy("model", F.expr("left(gram, length(gram) - 1)"))
    return stack(*counts_by_order).withColumns(
        {"order": F.length("gram"), "total": F.sum("count").over(context_window)}
    )
