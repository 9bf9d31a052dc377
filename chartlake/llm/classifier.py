"""A quality classifier: a support vector machine on naive Bayes features (Wang and Manning, 2012).

Each text is represented as a set of hashed word and word-shape n-grams. Each binary feature is
scaled by its log-count ratio between good and bad texts. A linear model with hinge loss is then
fitted to the scaled vectors by dual coordinate descent (Hsieh et al., 2008).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlake.llm import words
from chartlake.llm.documents import sample_per_label
from chartlake.llm.tasks import Batches, chunk_bounds, iter_chunks, text_job
from chartlake.llm.words import RaggedArray
from chartlake.operators.joins import broadcast_if_small, skew_join

_FEATURE_BITS = 18
_NUM_FEATURES = 1 << _FEATURE_BITS
_WORD_NGRAM_SIZES = (1, 2)
_SHAPE_NGRAM_SIZES = (1, 3)
_MAX_REPEAT_DISTANCE = 4
# A text on the margin scores 0.95 on the positive side and 0.05 on the negative side.
_SCORE_SLOPE = 3.0
_MAX_EPOCHS = 100
_TOLERANCE = 0.01


@dataclass(frozen=True)
class QualityModel:
    """Fitted parameters: a log-count ratio and a weight per hashed n-gram, and the intercept."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return each text's signed margin, mapped to the range 0 to 1 with a sigmoid."""
        features = extract_text_features(texts)
        terms = (
            _normalize_features(features, self.ratios).values
            * self.weights[features.values]
        )
        margins = np.bincount(features.owners(), terms, len(features)) + self.bias
        return (1 + np.tanh(_SCORE_SLOPE * margins / 2)) / 2


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    cost: float = 5.0,
    sample_documents: int = 2500,
    sample_features: int = 4_000_000,
) -> QualityModel:
    """Train on the documents whose ``quality`` in ``labels`` is 1 (good) or 0 (bad).

    Log-count ratios use all labelled documents. Coordinate descent is sequential, so it runs on a
    random sample per class: at most ``sample_documents`` distinct texts and ``sample_features``
    n-grams in total. Null and other labels are ignored, as are documents with a null id or
    conflicting labels. If there are no labels, every text scores 0.5.
    """
    consistent_labels = (
        labels.where(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(
            F.min("quality").cast("int").alias("label"),
            F.max("quality").alias("highest"),
        )
        .where("label = highest")
    )
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    with text_job(docs.sparkSession) as store:
        label_lookup = broadcast_if_small(store(consistent_labels.drop("highest")))
        labelled = store(skew_join(texts, label_lookup, ["doc_id"]).drop("doc_id"))
        ratios = _compute_log_count_ratios(labelled)
        sample = sample_per_label(labelled, sample_documents, store)
        features, is_good = _collect_features(sample, sample_features)
    weights, bias = dual_coordinate_descent(
        features, ratios, np.where(is_good, 1, -1), cost
    )
    return QualityModel(ratios, weights, bias)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` from 0 (bad) to 1 (good), based only on the text.

    Text that is null or has no words yields no n-grams and is scored by the intercept alone.
    """
    broadcast_params = docs.sparkSession.sparkContext.broadcast(
        (model.ratios, model.weights, model.bias)
    )

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        local_model = QualityModel(*broadcast_params.value)
        chunk_scores = [
            local_model.scores(texts[start:end]) for start, end in chunk_bounds(texts)
        ]
        return pa.array(np.concatenate([np.empty(0), *chunk_scores]))

    return docs.withColumn("score", score("text"))


def extract_text_features(texts: pa.Array) -> RaggedArray:
    """Return the sorted, distinct n-gram feature indices of each text."""
    strings, offsets = words.split_words(texts)
    word_bytes = words.to_utf8_bytes(strings)
    tokens = RaggedArray(words.hash_strings(word_bytes), offsets)
    shapes = _extract_word_shapes(word_bytes, tokens)
    ngram_groups = [words.hash_ngrams(tokens, length) for length in _WORD_NGRAM_SIZES]
    ngram_groups += [words.hash_ngrams(shapes, length) for length in _SHAPE_NGRAM_SIZES]

    feature_ids = (
        group.values.view(np.int64) & (_NUM_FEATURES - 1) for group in ngram_groups
    )
    keys = [
        group.owners() << _FEATURE_BITS | ids
        for group, ids in zip(ngram_groups, feature_ids)
    ]
    ordered = np.sort(
        np.concatenate(keys).astype(np.min_scalar_type(len(texts) << _FEATURE_BITS))
    )
    distinct = np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
    bounds = np.searchsorted(distinct, np.arange(len(texts) + 1) << _FEATURE_BITS)
    return RaggedArray(distinct.astype(np.int64) & (_NUM_FEATURES - 1), bounds)


def dual_coordinate_descent(
    features: RaggedArray, ratios: np.ndarray, signs: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Fit the weights and intercept that minimize ``cost * hinge_loss + ||w||^2 / 2``.

    Optimizes one dual variable at a time between 0 and ``cost``, until the projected gradient is
    within tolerance. The intercept is the weight of a constant feature, so it is regularized too.
    """
    rows = list(features)
    norms = [float(np.linalg.norm(ratios[row])) for row in rows]
    weights = np.zeros(len(ratios))
    bias = 0.0
    duals = np.zeros(len(rows))
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_gradient = 0.0
        for i in rng.permutation(len(rows)).tolist():
            row, sign = rows[i], signs[i]
            vector = ratios[row] / (norms[i] or 1)
            gradient = sign * (weights[row] @ vector + bias) - 1
            curvature = 2 if norms[i] else 1
            step = min(max(duals[i] - gradient / curvature, 0), cost) - duals[i]
            if step:
                max_gradient = max(max_gradient, abs(gradient))
                duals[i] += step
                weights[row] += step * sign * vector
                bias += step * sign
        if max_gradient < _TOLERANCE:
            break
    return weights, float(bias)


def _extract_word_shapes(word_bytes: RaggedArray, tokens: RaggedArray) -> RaggedArray:
    """Encode each word's character classes and its distance to recent occurrences of that word.

    These capture all-caps text, symbol noise and repetition regardless of vocabulary or language.
    """
    predicates = (
        bytes.islower,
        bytes.isupper,
        bytes.isdigit,
        b".,".__contains__,
        bytes.isascii,
    )
    char_classes = [
        [*(pred(bytes([code])) for pred in predicates), True].index(True)
        for code in range(256)
    ]
    bits = (1 << np.array(char_classes, np.uint8)).take(word_bytes.values)
    shapes = np.bitwise_or.reduceat(bits, word_bytes.offsets[:-1]).astype(np.uint64)
    token_keys = tokens.values + tokens.owners().view(np.uint64)
    for distance in range(1, _MAX_REPEAT_DISTANCE + 1):
        shapes[distance:][token_keys[distance:] == token_keys[:-distance]] |= (
            128 << distance
        )
    return RaggedArray(words.mix64(shapes), tokens.offsets)


def _normalize_features(features: RaggedArray, ratios: np.ndarray) -> RaggedArray:
    """L2-normalize each text's log-count ratios so that long texts do not dominate."""
    values = ratios[features.values]
    row_indices = features.owners()
    norms = np.sqrt(np.bincount(row_indices, values * values, len(features)))
    return RaggedArray(
        values / np.where(norms > 0, norms, 1)[row_indices], features.offsets
    )


def _iter_labelled_features(
    batches: Batches,
) -> Iterator[tuple[pa.RecordBatch, RaggedArray]]:
    return (
        (chunk, extract_text_features(chunk["text"])) for chunk in iter_chunks(batches)
    )


def _compute_log_count_ratios(labelled: DataFrame) -> np.ndarray:
    """Compute log-count ratios from per-class document frequencies, with add-one smoothing."""

    def count_features(batches: Batches) -> Batches:
        counts = np.zeros(2 * _NUM_FEATURES, np.int64)
        for chunk, features in _iter_labelled_features(batches):
            labels = np.repeat(chunk["label"].to_numpy(), features.sizes())
            counts += np.bincount(
                labels * _NUM_FEATURES + features.values, minlength=len(counts)
            )
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "texts": counts[cells]})

    partial_counts = labelled.mapInArrow(count_features, "cell long, texts long")
    totals = partial_counts.groupBy("cell").agg(F.sum("texts").alias("texts")).toArrow()
    counts = np.ones(2 * _NUM_FEATURES)
    counts[totals["cell"].to_numpy()] += totals["texts"].to_numpy()
    neg_counts, pos_counts = counts.reshape(2, _NUM_FEATURES)
    return np.log(pos_counts / pos_counts.sum()) - np.log(neg_counts / neg_counts.sum())


def _collect_features(
    sample: DataFrame, max_features: int
) -> tuple[RaggedArray, np.ndarray]:
    """Collect features and labels to the driver, up to ``max_features`` n-grams per class."""

    def featurize(batches: Batches) -> Batches:
        for chunk, features in _iter_labelled_features(batches):
            lists = pa.ListArray.from_arrays(
                features.offsets, features.values.astype(np.int32)
            )
            yield chunk.select(["label", "draw"]).append_column("features", lists)

    featurized = sample.mapInArrow(
        featurize, "label int, draw long, features array<int>"
    )
    running_total = F.sum(F.size("features")).over(
        Window.partitionBy("label").orderBy("draw")
    )
    table = (
        featurized.withColumn("spent", running_total)
        .where(F.col("spent") <= max_features)
        .toArrow()
    )
    table = table.sort_by([("draw", "ascending"), ("label", "ascending")])
    lists = table["features"].combine_chunks()
    return (
        RaggedArray(lists.values.to_numpy(), lists.offsets.to_numpy()),
        table["label"].to_numpy(),
    )
