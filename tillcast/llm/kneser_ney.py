"""Interpolated Kneser-Ney models of character 4-grams, one per language.

An n-gram is packed into a long with 16 bits per character and its last character in the lowest bits,
so Spark derives contexts and lower-order n-grams with shifts and masks. A fitted model is two sorted
hash arrays: one maps n-grams to discounted probabilities, the other contexts to interpolation weights.

N-grams are never pruned. If the models exceed a task's memory, only the parameters for frequent
4-grams are broadcast, and the remaining 4-grams are scored by joining against the parameter table.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.columns import alias_columns, record
from tillcast.llm.batches import map_batches, map_values, sizes_to_offsets
from tillcast.scaling.lookup import lookup
from tillcast.sources.workspace import materialize, spool

ORDER = 4
MAX_BROADCAST_PARAMETERS = 4_000_000

_CHARACTER_BITS = 16
_HASH_FACTOR = 0x9E3779B97F4A7C15
_COUNTS_PER_TASK = 1 << 21
_PARAMETERS_PER_BLOCK = 1 << 22
_SCORED_SCHEMA = "has_letter boolean, length long, bits array<double>, rare array<struct<gram: long, n: long>>"
_FIRST_SURROGATE, _N_SURROGATES = 0xD800, 0x800


class HashArray(NamedTuple):
    """A lookup table sorted by key hash. The hash is collision-free, so lookups are exact."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> "HashArray":
        hashes = keys.view(np.uint64) * _HASH_FACTOR
        order = np.argsort(hashes)
        return cls(hashes[order], values[order].astype(np.float32))

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        if not len(self.hashes):
            return np.full(len(keys), default)
        hashes = keys * _HASH_FACTOR
        indices = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[indices] == hashes, self.values[indices], default)


class CharacterModel(NamedTuple):
    """The character n-gram model for a single language."""

    probabilities: HashArray
    weights: HashArray

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the surprisal in bits of each 4-gram's last character, interpolating from a uniform distribution."""
        probability = np.full(len(ngrams), 2.0**-_CHARACTER_BITS)
        for order in range(1, ORDER + 1):
            suffix = ngrams & np.uint64(2 ** (_CHARACTER_BITS * order) - 1)
            probability *= self.weights.get(suffix >> _CHARACTER_BITS, 1.0)
            probability += self.probabilities.get(suffix, 0.0)
        return -np.log2(probability)


def extract_char_ngrams(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the 4-gram ending at each character of the texts, and the offsets of each text's 4-grams.

    Texts are lowercased and padded with whitespace at both ends, and digits are normalized to ``0``.
    """
    padded = [f"{' ' * (ORDER - 1)}{text.lower()} " for text in texts]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    # Character codes must be nonzero, or n-grams of different orders could collide.
    characters = np.maximum(code_points, ord(" ")).astype(np.uint16)
    astral_indices = np.flatnonzero(code_points >= 2**_CHARACTER_BITS)
    characters[astral_indices] = (
        _FIRST_SURROGATE + code_points[astral_indices] % _N_SURROGATES
    )
    characters[characters - np.uint16(ord("0")) < 10] = ord("0")

    windows = np.ndarray(
        len(code_points) - ORDER + 1, ">u8", characters.astype(">u2"), strides=(2,)
    )
    offsets = sizes_to_offsets([len(text) for text in padded])
    cross_text_indices = (offsets[1:-1, None] - np.arange(1, ORDER)).ravel()
    return np.delete(windows.astype(np.uint64), cross_text_indices), offsets - (
        ORDER - 1
    ) * np.arange(len(offsets))


def count_ngrams(texts: DataFrame) -> DataFrame:
    """Count the 4-grams in ``text`` per integer ``label``, returning ``label``, ``gram`` and ``n``."""

    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        table = (
            pa.concat_tables(tables)
            .group_by(["label", "gram"], use_threads=False)
            .aggregate([("n", "sum")])
        )
        return table.rename_columns({"n_sum": "n"})

    def count_partition(batches):
        buffer, n_buffered = [], 0
        for batch in batches:
            for label in pc.unique(batch["label"]):
                ngrams, _ = extract_char_ngrams(
                    batch["text"].filter(pc.equal(batch["label"], label)).to_pylist()
                )
                ngram, n = pc.value_counts(ngrams.view(np.int64)).flatten()
                buffer.append(
                    pa.table({"label": pa.repeat(label, len(n)), "gram": ngram, "n": n})
                )
                n_buffered += len(n)
            if n_buffered > _COUNTS_PER_TASK:
                yield from merge_counts(buffer).to_batches()
                buffer, n_buffered = [], 0
        if buffer:
            yield from merge_counts(buffer).to_batches()

    partial_counts = map_batches(
        texts.select("label", "text"),
        "text",
        "label int, gram long, n long",
        count_partition,
    )
    return partial_counts.groupBy("label", "gram").agg(F.sum("n").alias("n"))


def estimate_parameters(counts: DataFrame) -> DataFrame:
    """Estimate a model per ``label`` from stored 4-gram counts and return one materialized parameter table.

    ``value`` is the discounted probability of the n-gram ``key``, or its interpolation weight when
    ``is_context`` is true. Rows for 4-grams also include the count ``n``.
    """
    ngrams = materialize(_count_all_orders(counts))
    n = F.col("n")
    n1 = F.count_if(n == 1) + 1
    n2 = F.count_if(n == 2) + 0.5
    discounts = ngrams.groupBy("label", "width").agg(
        (n1 / (n1 + 2 * n2)).alias("discount")
    )
    follower = record(
        gram=F.col("gram"),
        mass=n - F.col("discount"),
        n=F.when(F.col("width") == ORDER, n),
    )
    # The broadcast and collect_list are bounded: four discounts per label, at most 65,536 followers per context.
    contexts = (
        ngrams.join(F.broadcast(discounts), ["label", "width"])
        .groupBy(
            "label", F.shiftrightunsigned("gram", _CHARACTER_BITS).alias("context")
        )
        .agg(
            *alias_columns(
                total=F.sum(n),
                spared=F.count("*") * F.max("discount"),
                followers=F.collect_list(follower),
            )
        )
    )

    def build_parameter(
        key: Column, is_context: bool, mass: Column, count: Column
    ) -> Column:
        return record(
            key=key,
            is_context=F.lit(is_context),
            value=(mass / F.col("total")).cast("float"),
            n=count,
        )

    probabilities = F.transform(
        "followers", lambda x: build_parameter(x.gram, False, x.mass, x.n)
    )
    weight = build_parameter(
        F.col("context"), True, F.col("spared"), F.lit(None).cast("long")
    )
    return materialize(
        contexts.select("label", F.inline(F.concat(probabilities, F.array(weight))))
    )


class CharacterModels:
    """Scores texts with the models for selected labels from :func:`estimate_parameters`.

    Args:
        broadcast_limit: Maximum number of parameters to broadcast. Affects the query plan, never the scores.

    Attributes:
        resident: The portion of each label's model that is broadcast to every task.
    """

    def __init__(
        self,
        parameters: DataFrame,
        labels: Sequence[int],
        broadcast_limit: int = MAX_BROADCAST_PARAMETERS,
    ):
        self._labels = list(labels)
        self._parameters = parameters.filter(F.col("label").isin(self._labels))
        self._is_whole = self._parameters.count() <= broadcast_limit
        broadcast_df = (
            self._parameters
            if self._is_whole
            else _select_broadcast_parameters(self._parameters, broadcast_limit)
        )
        self.resident = _build_models(broadcast_df.drop("n").toArrow(), self._labels)

    def cross_entropies(self, texts: DataFrame) -> DataFrame:
        """Replace ``text`` with ``has_letter``, ``length`` and ``entropies`` (bits per character for each model)."""
        models = self.resident
        is_fully_broadcast = self._is_whole
        scored = map_values(
            texts,
            "text",
            _SCORED_SCHEMA,
            lambda batch: _score_batch(batch, models, is_fully_broadcast),
        )
        if not is_fully_broadcast:
            scored = self._add_rare_bits(scored)
        entropies = F.transform("bits", lambda bits: bits / F.col("length"))
        return scored.withColumn("entropies", entropies).drop("bits", "rare")

    def _add_rare_bits(self, scored: DataFrame) -> DataFrame:
        scored = spool(
            scored.withColumn("number", F.monotonically_increasing_id()),
            "partial-scores",
        )
        rare_ngrams = scored.select("number", F.inline("rare"))
        ngram_bits = self._bits_of(materialize(rare_ngrams.select("gram").distinct()))
        sums = F.array(
            *(
                F.sum(F.col("n") * F.col("bits")[index])
                for index in range(len(self._labels))
            )
        )
        rare_bits = (
            lookup(rare_ngrams, ngram_bits, ["gram"], "number")
            .groupBy("number")
            .agg(sums.alias("added"))
        )
        total_bits = F.coalesce(F.zip_with("bits", "added", lambda x, y: x + y), "bits")
        return (
            scored.join(rare_bits, "number", "left")
            .withColumn("bits", total_bits)
            .drop("number", "added")
        )

    def _bits_of(self, ngrams: DataFrame) -> DataFrame:
        """Compute ``bits`` per distinct ``gram`` and model, joining each hash block to the parameters it needs."""
        labels = self._labels
        n_blocks = math.ceil(
            max(ngrams.count(), 1) * 2 * ORDER * len(labels) / _PARAMETERS_PER_BLOCK
        )
        block = F.pmod(F.xxhash64("gram"), F.lit(n_blocks)).alias("block")
        block_parameters = (
            ngrams.select(block, _explode_lookup_keys("gram"))
            .distinct()
            .join(self._parameters.drop("n"), "key")
        )

        def score_block(block_ngrams: pa.Table, parameters: pa.Table) -> pa.Table:
            keys = block_ngrams["gram"].to_numpy().view(np.uint64)
            bits = _columns_to_list_array(
                [model.bits(keys) for model in _build_models(parameters, labels)]
            )
            return pa.table({"gram": block_ngrams["gram"], "bits": bits})

        blocks = (
            ngrams.select(block, "gram")
            .groupBy("block")
            .cogroup(block_parameters.groupBy("block"))
        )
        return blocks.applyInArrow(score_block, "gram long, bits array<double>")


def _count_all_orders(counts: DataFrame) -> DataFrame:
    """Return raw counts for 4-grams and continuation counts (distinct preceding characters) for lower orders."""
    suffixes = [
        F.col("gram").bitwiseAND(2 ** (_CHARACTER_BITS * order) - 1)
        for order in range(2, ORDER)
    ]
    extensions = counts.select(
        "label", F.posexplode(F.array(*suffixes, "gram")).alias("index", "longer")
    ).distinct()
    order = F.col("index") + 1
    mask = (
        F.call_function("shiftleft", F.lit(1).cast("long"), _CHARACTER_BITS * order) - 1
    )
    lower_orders = extensions.groupBy(
        "label", *alias_columns(gram=F.col("longer").bitwiseAND(mask), width=order)
    )
    return counts.withColumn("width", F.lit(ORDER)).unionByName(
        lower_orders.agg(F.count("*").alias("n"))
    )


def _explode_lookup_keys(col_name: str) -> Column:
    """Explode a 4-gram into one row per lookup ``key`` needed to score it: its suffixes and their contexts."""
    suffixes = [
        F.col(col_name),
        *(
            F.col(col_name).bitwiseAND(2 ** (_CHARACTER_BITS * order) - 1)
            for order in range(1, ORDER)
        ),
    ]
    contexts = [F.shiftrightunsigned(suffix, _CHARACTER_BITS) for suffix in suffixes]
    return F.explode(F.array(*suffixes, *contexts)).alias("key")


def _select_broadcast_parameters(parameters: DataFrame, limit: int) -> DataFrame:
    """Select parameters for the most frequent 4-grams, using the lowest power-of-two cutoff that fits ``limit``."""
    ngrams = (
        parameters.dropna(subset="n")
        .groupBy(F.col("key").alias("gram"))
        .agg(F.sum("n").alias("n"))
    )
    keys = (
        ngrams.select(_explode_lookup_keys("gram"), "n")
        .groupBy("key")
        .agg(F.length(F.bin(F.max("n"))).alias("band"))
    )
    banded = materialize(parameters.join(keys, "key"))
    band_sizes = dict(banded.groupBy("band").count().collect())
    selected_bands = [
        cutoff
        for cutoff in band_sizes
        if sum(n for band, n in band_sizes.items() if band >= cutoff) <= limit
    ]
    return banded.filter(F.col("band").isin(selected_bands)).drop("band")


def _build_models(parameters: pa.Table, labels: Sequence[int]) -> list[CharacterModel]:
    label, key, is_context, value = (
        parameters[name].to_numpy() for name in ("label", "key", "is_context", "value")
    )

    def build_lookup(mask: np.ndarray) -> HashArray:
        return HashArray.of(key[mask], value[mask])

    return [
        CharacterModel(
            build_lookup((label == target) & ~is_context),
            build_lookup((label == target) & is_context),
        )
        for target in labels
    ]


def _score_batch(
    batch: pa.Array, models: Sequence[CharacterModel], is_fully_broadcast: bool
) -> list:
    """Return each text's ``has_letter``, length, total bits for broadcast 4-grams, and counts of the remaining 4-grams."""
    texts = batch.to_pylist()
    ngrams, offsets = extract_char_ngrams(texts)
    encoded = pc.dictionary_encode(ngrams)
    unique_ngrams = encoded.dictionary.to_numpy()
    indices = encoded.indices.to_numpy().astype(np.intp)
    is_broadcast, rare_positions = True, np.empty(0, np.intp)
    if not is_fully_broadcast:
        is_broadcast = np.logical_or.reduce(
            [model.probabilities.get(unique_ngrams, -1.0) >= 0 for model in models]
        )
        rare_positions = np.flatnonzero(~is_broadcast[indices])
    bits = [
        np.add.reduceat(
            (model.bits(unique_ngrams) * is_broadcast).take(indices), offsets[:-1]
        )
        for model in models
    ]

    text_indices = np.searchsorted(offsets, rare_positions, "right") - 1
    pairs, n = np.unique(
        text_indices * len(unique_ngrams) + indices[rare_positions], return_counts=True
    )
    text_indices, codes = np.divmod(pairs, len(unique_ngrams))
    rare_counts = pa.StructArray.from_arrays(
        [unique_ngrams[codes].view(np.int64), n], ["gram", "n"]
    )
    rare = pa.ListArray.from_arrays(
        np.searchsorted(text_indices, np.arange(len(offsets))).astype(np.int32),
        rare_counts,
    )
    return [
        np.array([any(map(str.isalpha, text)) for text in texts]),
        np.diff(offsets),
        _columns_to_list_array(bits),
        rare,
    ]


def _columns_to_list_array(columns: Sequence[np.ndarray]) -> pa.Array:
    values = np.column_stack(columns).ravel()
    return pa.ListArray.from_arrays(
        np.arange(0, len(values) + 1, len(columns), dtype=np.int32), values
    )
