"""Document quality scoring with ordinal regression on hashed text features.

The model is trained on a bounded sample of rated documents and can then score any corpus without a shuffle.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, size, xxhash64

from rostersift.llm.arrays import combine, lengths_to_offsets, to_lists
from rostersift.llm.expressions import expand_struct
from rostersift.llm.ordinal import SparseRows, fit_cumulative_link, sigmoid
from rostersift.llm.sharing import broadcast_model
from rostersift.llm.words import WHITESPACE_SPLIT, hash_all, map_texts, split_words
from rostersift.workspace import materialize, temporary_results

FEATURE_BITS = 20
MAX_EXAMPLES = 10_000
# Each sparse feature entry takes eight bytes.
MAX_FEATURE_VALUES = 8_000_000
MAX_STEPS = 80
PRIOR_STDDEV = 10.0

# Pseudocount for additive smoothing, which keeps the log-count ratio of rare features near zero.
_SMOOTHING = 20
_MIN_EXAMPLES_PER_FEATURE = 3
_STEM_BYTES = 4
_PUNCTUATION = string.punctuation.encode()
# Word shapes map uppercase letters to A, other letters to a and digits to 0. Punctuation is unchanged.
_WORD_SHAPE_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
    + bytes(range(128, 256)),
    b"A" * 26 + b"0" * 10 + b"a" * (26 + 128),
)
_REPEATED_WORD_FEATURE = 0


def extract_hashed_features(texts: pa.Array) -> SparseRows:
    """Extract sparse features from each text: words, stems, word shapes and consecutive word repeats.

    Each value is the square root of the feature count divided by the word count. This normalizes for
    text length while still giving weight to rare words.
    """
    words = split_words(texts, WHITESPACE_SPLIT)
    word_ids, vocab = words.encode()
    vocab_bytes = b" ".join([*vocab, b""])
    normalized = vocab_bytes.lower().translate(None, _PUNCTUATION).split(b" ")[:-1]
    char_classes = np.frombuffer(vocab_bytes.translate(_WORD_SHAPE_TABLE), np.uint8)
    shapes = (
        char_classes[np.diff(char_classes, prepend=ord(" ")) != 0]
        .tobytes()
        .split(b" ")[:-1]
    )

    row_keys = np.repeat(np.arange(len(texts)) << FEATURE_BITS, words.counts())
    keys = [
        row_keys[1:][(word_ids[1:] == word_ids[:-1]) & (row_keys[1:] == row_keys[:-1])]
        + _REPEATED_WORD_FEATURE
    ]
    for feature_type, terms in enumerate(
        [normalized, [word[:_STEM_BYTES] for word in normalized], shapes]
    ):
        buckets = combine(hash_all(terms), np.uint64(feature_type)) >> (
            64 - FEATURE_BITS
        )
        keys.append(row_keys + buckets.astype(np.int64)[word_ids])
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    rows = keys >> FEATURE_BITS
    columns = (keys % 2**FEATURE_BITS).astype(np.int32)
    values = np.sqrt(counts / words.counts()[rows]).astype(np.float32)
    return SparseRows(
        lengths_to_offsets(np.bincount(rows, minlength=len(texts))), columns, values
    )


@dataclass(frozen=True)
class QualityModel:
    """Ordinal model with ascending ``grades``, the ``thresholds`` between them, and one weight per hashed feature."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def grade(
        self, docs: DataFrame, pass_grade: float, confidence: float = 0.5
    ) -> DataFrame:
        """Add the columns ``expected_grade``, ``tail_probability`` (of ``pass_grade`` or higher) and ``keep``.

        ``keep`` is true when that probability is at least ``confidence``. Each ``text`` is scored in full
        and independently, so duplicate rows and nulls in other columns pass through, and empty input gives
        empty output. Null texts and texts without words get a null grade and probability 0. A model trained
        on no ratings gives all other texts a null grade and probability 1. Existing output columns are overwritten.
        """
        model = broadcast_model(docs.sparkSession, self)
        schema = "expected_grade double, tail_probability double"
        predictions = map_texts(
            lambda texts: model.value.predict(texts, pass_grade), "text", schema
        )
        return expand_struct(docs, predictions).withColumn(
            "keep", col("tail_probability") >= confidence
        )

    def predict(self, texts: pa.Array, pass_grade: float) -> pa.StructArray:
        """Return the expected grade and tail probability of each text."""
        features = extract_hashed_features(texts)
        is_empty = np.diff(features.offsets) == 0
        cutpoints = np.concatenate([[-np.inf], self.thresholds, [np.inf]])
        tail_probs = sigmoid(features.times(self.weights)[:, None] - cutpoints)
        expected = (-np.diff(tail_probs) * self.grades).sum(axis=1)
        pass_probs = np.where(
            is_empty, 0, tail_probs[:, np.searchsorted(self.grades, pass_grade)]
        )
        masked_grades = pa.array(expected, mask=is_empty | (len(self.grades) == 0))
        return pa.StructArray.from_arrays(
            [masked_grades, pa.array(pass_probs)],
            ["expected_grade", "tail_probability"],
        )


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_feature_values: int = MAX_FEATURE_VALUES,
    seed: int = 0,
) -> QualityModel:
    """Train on ``(doc_id, text)`` documents joined to ``(doc_id, grade)`` ratings on any ordered numeric scale.

    Up to ``max_examples`` documents are sampled by a seeded hash of the id and collected to the driver as
    full-text feature vectors. The sample is reduced if it would exceed ``max_feature_values`` entries in total.

    Ratings with a null id or grade and texts without words are ignored. Documents are deduplicated by id,
    keeping the lowest grade and the first text in sort order.
    """
    min_ratings = (
        ratings.dropna(subset=["doc_id", "grade"])
        .groupBy("doc_id")
        .agg(F.min("grade").alias("grade"))
    )
    matched_ratings = min_ratings.join(docs.select("doc_id"), "doc_id", "left_semi")
    sample_order = [xxhash64(lit(seed), "doc_id"), "doc_id"]
    sampled_ratings = matched_ratings.orderBy(sample_order).limit(max_examples)
    sampled_docs = docs.select("doc_id", col("text").cast("string")).join(
        broadcast(sampled_ratings), "doc_id"
    )
    texts = sampled_docs.groupBy("doc_id", "grade").agg(F.min("text").alias("text"))

    def vectorize(batch: pa.Array) -> pa.Array:
        offsets, columns, values = extract_hashed_features(batch)
        list_arrays = [to_lists(columns, offsets), to_lists(values, offsets)]
        return pa.StructArray.from_arrays(list_arrays, ["columns", "values"])

    vectors = expand_struct(
        texts, map_texts(vectorize, "text", "columns array<int>, values array<float>")
    )
    with temporary_results():
        vectors = materialize(vectors.where(size("columns") > 0).drop("text"))
        # The unpartitioned window and the broadcast only process one narrow row per example.
        totals = vectors.select(
            "doc_id",
            F.sum(size("columns")).over(Window.orderBy(sample_order)).alias("total"),
        )
        within_limit = totals.where(col("total") <= max_feature_values)
        examples = _collect_examples(
            vectors.join(broadcast(within_limit), "doc_id", "left_semi")
        )
    pa.default_memory_pool().release_unused()
    return _fit_examples(*examples)


def _fit_examples(features: SparseRows, ratings: np.ndarray) -> QualityModel:
    """Fit the model to feature vectors and ratings. With fewer than two distinct grades, all weights are zero."""
    grades, ranks = np.unique(ratings, return_inverse=True)
    weights = np.zeros(2**FEATURE_BITS, np.float32)
    if len(grades) < 2:
        return QualityModel(grades, np.zeros(0), weights)
    # Rare features would mostly overfit, so they all map to one last column whose weight is fixed at 0.
    is_frequent = (
        _binarize(features).column_sums(np.ones(len(ranks)), len(weights))
        >= _MIN_EXAMPLES_PER_FEATURE
    )
    column_map = np.where(
        is_frequent, np.cumsum(is_frequent) - 1, is_frequent.sum()
    ).astype(np.int32)
    features = features._replace(columns=column_map[features.columns])
    prior_stddevs = PRIOR_STDDEV * _max_log_count_ratio(
        features, ranks, is_frequent.sum() + 1
    )
    prior_stddevs[-1] = 0
    fitted_weights, thresholds = fit_cumulative_link(
        features, ranks, prior_stddevs, MAX_STEPS
    )
    weights[is_frequent] = fitted_weights[:-1]
    return QualityModel(grades, thresholds, weights)


def _collect_examples(vectors: DataFrame) -> tuple[SparseRows, np.ndarray]:
    """Collect the sample to the driver, sorted by id so that training does not depend on partitioning."""
    table = vectors.toArrow()
    order = np.argsort(table["doc_id"].to_numpy()).tolist()
    columns, values = (
        [table[name][row].values.to_numpy() for row in order]
        for name in ("columns", "values")
    )
    flattened = (np.concatenate(arrays or [[]]) for arrays in (columns, values))
    return SparseRows(lengths_to_offsets(list(map(len, columns))), *flattened), table[
        "grade"
    ].to_numpy()[order].astype(float)


def _binarize(features: SparseRows) -> SparseRows:
    return features._replace(values=np.ones(1, np.float32))


def _max_log_count_ratio(
    features: SparseRows, ranks: np.ndarray, width: int
) -> np.ndarray:
    """Return each feature's largest absolute one-vs-rest log-count ratio over all grades (Wang and Manning, 2012).

    Scaling the prior by this ratio lets a few discriminative words outweigh many uninformative ones.
    """
    indicators = _binarize(features)
    doc_freq = indicators.column_sums(np.ones(len(ranks)), width)
    max_log_ratio = np.zeros(width)
    for rank in range(ranks.max() + 1):
        class_prior = np.mean(ranks == rank)
        class_freq = indicators.column_sums(ranks == rank, width)
        ratio = (class_freq / class_prior + _SMOOTHING) / (
            (doc_freq - class_freq) / (1 - class_prior) + _SMOOTHING
        )
        max_log_ratio = np.maximum(max_log_ratio, np.abs(np.log(ratio)))
    return max_log_ratio
