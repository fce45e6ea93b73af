"""Document quality scoring with co-training (Blum and Mitchell, 1998).

Two classifiers are trained on separate feature views. The content view covers character classes and
word repetition. The page view covers metadata such as source, length and line layout. Both start
from the labelled documents. In each round, each classifier scores all unlabelled documents and adds
its most confident predictions to the other's training set as pseudo-labels. Finally, both are
calibrated on held-out labelled documents and their log-odds are summed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kindred.functions.vectors import dot_constant
from kindred.kernels.arrays import lists_to_matrix
from kindred.llm.columns import apply_text_udf, row_key, text_or_empty
from kindred.llm.kernels.content import ContentFeatures
from kindred.llm.kernels.linear import calibrate, fit_logistic
from kindred.llm.sampling import consistent_labels, uniform_hash
from kindred.sources.tables import small_table
from kindred.storage.scratch import StagedTable, stage

VIEWS = ("content", "page")
SAMPLE_ROWS = 20_000
CO_TRAINING_ROUNDS = 3
# Maximum pseudo-labels per view per round, and the minimum confidence required for each.
PSEUDO_LABELS_PER_ROUND = 1_000
MIN_CONFIDENCE = 0.9
# Every nth labelled document is held out for calibration.
CALIBRATION_STEP = 4
PENALTY = 3.0
# Number of feature hashing buckets per metadata column.
METADATA_BUCKETS = 32


@dataclass(frozen=True)
class QualityModel:
    """Per-view calibrated weights (bias last), prior log-odds and pseudo-label counts received."""

    weights: Mapping[str, np.ndarray]
    prior: float
    n_pseudo_labels: Mapping[str, int]


def extract_feature_views(
    docs: DataFrame, metadata: Sequence[str] = ("source", "lang")
) -> DataFrame:
    """Return ``doc_id, key, content, page`` for every row, with both feature views as float arrays.

    Texts are never truncated, and null text is treated as empty. A null in a ``metadata`` column is
    treated as its own category. Other columns are ignored.
    """
    line_lengths = F.transform(F.split(text_or_empty(), "\n"), F.length)
    buckets = [F.pmod(F.xxhash64(name), F.lit(METADATA_BUCKETS)) for name in metadata]
    features = docs.select(
        "doc_id",
        row_key().alias("key"),
        apply_text_udf(ContentFeatures, "array<float>").alias("content"),
        (F.length(text_or_empty()) + 1).alias("n_chars"),
        line_lengths.alias("lengths"),
        F.array(*buckets).alias("buckets"),
    )
    layout_exprs = [
        "ln(n_chars)",
        "pow(n_chars, -0.5)",
        "ln(size(lengths))",
        "1 / size(lengths)",
        "ln(array_max(lengths) + 1)",
        "array_max(lengths) / n_chars",
        "pow(ln(n_chars / size(lengths)), 2)",
    ]
    one_hot_exprs = [
        f"float(buckets[{col_index}] = {bucket})"
        for col_index in range(len(metadata))
        for bucket in range(METADATA_BUCKETS)
    ]
    page_features = F.expr(f"array({', '.join(layout_exprs + one_hot_exprs)})").cast(
        "array<float>"
    )
    return features.select("doc_id", "key", "content", page_features.alias("page"))


def co_train(
    views: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    exchanges: int = CO_TRAINING_ROUNDS,
    picks: int = PSEUDO_LABELS_PER_ROUND,
) -> QualityModel:
    """Fit both views on at most ``sample_rows`` labelled rows and on each other's pseudo-labels.

    ``views`` comes from ``extract_feature_views``, and ``labels`` has ``doc_id, label`` (1 for high
    quality). Rows with a null id, a null label or conflicting labels are treated as unlabelled.
    Confidence ties are broken by row hash. If either class has no examples, the model predicts the
    smoothed base rate for every row.
    """
    labels = consistent_labels(
        labels.select("doc_id", F.col("label").cast("boolean").alias("label"))
    )
    staged = stage(
        views.join(labels, "doc_id", "left").drop("doc_id"), n_labelled=F.count("label")
    )
    labelled = _sample(staged, sample_rows)
    is_positive = labelled["label"].to_numpy()
    positive_rate = (is_positive.sum() + 1) / (len(is_positive) + 2)
    prior = float(np.log(positive_rate / (1 - positive_rate)))
    if is_positive.all() or not is_positive.any():
        return QualityModel(
            dict.fromkeys(VIEWS, np.array([prior])), prior, dict.fromkeys(VIEWS, 0)
        )

    # The sample is sorted by label, so the split is stratified. Skip it if either class is too small.
    is_holdout = np.arange(len(is_positive)) % CALIBRATION_STEP == 0
    if min(is_positive.sum(), (~is_positive).sum()) < 2 * CALIBRATION_STEP:
        training = holdout = labelled
    else:
        training, holdout = labelled.filter(~is_holdout), labelled.filter(is_holdout)

    examples = dict.fromkeys(VIEWS, training)
    unlabelled = staged.rows.filter(F.col("label").isNull())
    quotas = {
        True: round(picks * positive_rate),
        False: picks - round(picks * positive_rate),
    }
    for _ in range(exchanges):
        pseudo_labels = [
            _select_pseudo_labels(
                unlabelled,
                teacher,
                _fit_view(examples[teacher], teacher),
                examples[student],
                quotas,
            )
            for student, teacher in zip(VIEWS, reversed(VIEWS), strict=True)
        ]
        if not any(map(len, pseudo_labels)):
            break
        for student, new_examples in zip(VIEWS, pseudo_labels, strict=True):
            examples[student] = pa.concat_tables(
                [examples[student], new_examples.cast(training.schema)]
            )
    staged.drop()

    weights = {
        view: _calibrate_weights(_fit_view(examples[view], view), holdout, view)
        for view in VIEWS
    }
    return QualityModel(
        weights, prior, {v: len(examples[v]) - len(training) for v in VIEWS}
    )


def score_quality(views: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id, content_score, page_score, score``, each score a probability of high quality.

    Duplicate rows and rows with null ids are preserved. Empty input produces empty output.
    """
    logits = {view: _log_odds(view, model.weights[view]) for view in VIEWS}
    scores = {f"{view}_score": logits[view] for view in VIEWS}
    scores["score"] = logits["content"] + logits["page"] - model.prior
    return views.select(
        "doc_id", *[(1 / (1 + F.exp(-x))).alias(name) for name, x in scores.items()]
    )


def _sample(staged: StagedTable, max_rows: int) -> pa.Table:
    is_sampled = F.col("label").isNotNull() & (
        uniform_hash("key") * staged.figures["n_labelled"] <= max_rows
    )
    sampled = (
        staged.rows.filter(is_sampled).orderBy(uniform_hash("key")).limit(max_rows)
    )
    return sampled.toArrow().sort_by([("label", "ascending"), ("key", "ascending")])


def _select_pseudo_labels(
    unlabelled: DataFrame,
    view: str,
    weights: np.ndarray,
    existing: pa.Table,
    quotas: dict[bool, int],
) -> pa.Table:
    """Pseudo-label the view's most confident rows for each class, excluding those in ``existing``."""
    keys = [(key,) for key in pc.unique(existing["key"]).to_pylist()]
    existing_keys = F.broadcast(
        small_table(unlabelled.sparkSession, keys, "key bigint")
    )
    candidates = unlabelled.join(existing_keys, "key", "left_anti")
    pseudo_labels = []
    for label, quota in quotas.items():
        logit = _log_odds(view, weights if label else -weights)
        confident_rows = candidates.filter(
            logit >= np.log(MIN_CONFIDENCE / (1 - MIN_CONFIDENCE))
        )
        top_rows = confident_rows.orderBy(logit.desc(), "key").limit(quota)
        pseudo_labels.append(top_rows.withColumn("label", F.lit(label)))
    return reduce(DataFrame.union, pseudo_labels).toArrow()


def _fit_view(examples: pa.Table, view: str) -> np.ndarray:
    """Fit logistic regression on standardised features and return weights on the original scale."""
    features = lists_to_matrix(examples[view]).astype(float)
    mean = features.mean(axis=0)
    std = np.maximum(features.std(axis=0), 0.02)
    weights = fit_logistic(
        (features - mean) / std, examples["label"].to_numpy(), PENALTY
    )
    coefficients = weights[:-1] / std
    return np.append(coefficients, weights[-1] - coefficients @ mean)


def _calibrate_weights(weights: np.ndarray, holdout: pa.Table, view: str) -> np.ndarray:
    margins = lists_to_matrix(holdout[view]) @ weights[:-1] + weights[-1]
    slope, intercept = calibrate(margins[:, None], holdout["label"].to_numpy())
    return np.append(slope * weights[:-1], slope * weights[-1] + intercept)


def _log_odds(view: str, weights: np.ndarray) -> Column:
    return dot_constant(view, weights[:-1]) + float(weights[-1])
