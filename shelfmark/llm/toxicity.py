"""Toxicity severity classification using cumulative-link ordinal regression (McCullagh, 1980).

A text's score is a weighted sum of its features, and ``P(grade > k) = sigmoid(score - threshold[k])`` for increasing
thresholds. Features are words and word prefixes, so that inflected forms share features.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.llm.documents import (
    doc_id,
    columns_by_name,
    restore_columns,
    stash_columns,
    text_or_empty,
)
from shelfmark.llm.tables import sample_by_hash
from shelfmark.llm.tasks import arrow_schema, batch_of, make_row_udf, iter_rows
from shelfmark.storage.scratch import materialize

WORD = re.compile(r"\w+")
PREFIX_LENGTHS = (4, 5, 6, 7, 8)

MAX_EXAMPLES = 30_000
MAX_FEATURES = 2_000

# Critical value of the G-test at p = 0.001.
MIN_G_STATISTIC = 10.83

TEXT_BATCH_SIZE = 2000
FEATURE_COUNTS_SCHEMA = "feature string, texts bigint, toxic_texts bigint"
PREDICTION_SCHEMA = "expected_severity double, toxic_probability double, grade int"


@dataclass(frozen=True)
class SeverityModel:
    """Ordinal model with feature weights, the sorted training ``grades``, and thresholds between adjacent grades."""

    weights: Mapping[str, float]
    grades: Sequence[int]
    thresholds: Sequence[float]

    def score(self, text: str) -> float:
        return math.fsum(
            self.weights[name] * value
            for name, value in _compute_feature_values(text, self.weights).items()
        )

    def predict(self, text: str) -> tuple[float, float, int]:
        """Return the expected grade, the probability of a grade above 0, and the median grade."""
        exceedance_probs = _sigmoid(self.score(text) - np.array(self.thresholds))
        probs = -np.diff([1.0, *exceedance_probs, 0.0])
        grades = np.array(self.grades)
        return (
            float(probs @ grades),
            float(probs[grades > 0].sum()),
            int(grades[(exceedance_probs >= 0.5).sum()]),
        )


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Return ``text`` and ``grade`` for up to ``max_examples`` labelled documents, sampled by ``doc_id`` hash.

    Labels are integers, with 0 meaning non-toxic. Null labels and ids are skipped. If an id has multiple labels or
    texts, the maximum is used.
    """
    valid_labels = labels.select(
        doc_id(), F.col(label_col).cast("int").alias("grade")
    ).dropna()
    grades = valid_labels.groupBy("doc_id").agg(F.max("grade").alias("grade"))
    matched_grades = grades.join(docs.select(doc_id()), "doc_id", "left_semi")
    sampled_grades = sample_by_hash(
        matched_grades, matched_grades.count(), max_examples, "doc_id"
    )
    examples = docs.select(doc_id(), text_or_empty().alias("text")).join(
        F.broadcast(sampled_grades), "doc_id"
    )
    return materialize(
        examples.groupBy("doc_id", "grade")
        .agg(F.max("text").alias("text"))
        .select("text", "grade")
    )


def derive_grades_from_flags(
    examples: DataFrame, cut_points: Sequence[float] = (2.5, 5.0)
) -> DataFrame:
    """Derive ordinal grades from binary labels when graded labels are unavailable. Grades reflect the amount of abuse.

    A binary model scores the abusive words in each text. A flagged text gets grade 1, plus one for each of the
    ``cut_points`` its score reaches. Cut points are multiples of the binary model's decision threshold.
    """
    binary_model = fit_severity(examples)
    cutoffs = [
        point * threshold
        for threshold in binary_model.thresholds[:1]
        if threshold > 0
        for point in cut_points
    ]
    grade_udf = make_row_udf(
        lambda text, flag: flag and 1 + bisect_right(cutoffs, binary_model.score(text)),
        "int",
    )
    return materialize(examples.withColumn("grade", grade_udf("text", "grade")))


def fit_severity(
    examples: DataFrame, max_features: int = MAX_FEATURES, penalty: float = 1.0
) -> SeverityModel:
    """Fit a severity model to the output of :func:`sample_labelled_examples`.

    Spark selects the ``max_features`` features most strongly associated with toxicity. Only their values are
    collected, which bounds the size of the sparse matrix on the driver. Weights are non-negative, so benign words
    cannot offset abusive ones, and the L1 ``penalty`` keeps most at zero. With only one grade, the model always
    predicts that grade; with no examples, it predicts 0.
    """
    grade_counts = dict(examples.groupBy("grade").count().collect())
    grades = sorted(grade_counts) or [0]
    if len(grades) == 1:
        return SeverityModel({}, grades, [])
    feature_names = _select_features(
        examples,
        grades[0],
        1 - grade_counts[grades[0]] / sum(grade_counts.values()),
        max_features,
    )
    feature_index = {name: index for index, name in enumerate(feature_names)}
    vectorize_udf = make_row_udf(
        lambda text: sorted(
            (feature_index[name], value)
            for name, value in _compute_feature_values(text, feature_index).items()
        ),
        "array<struct<column int, value double>>",
    )
    vector_counts = (
        examples.select("grade", vectorize_udf("text").alias("entries"))
        .groupBy("grade", "entries")
        .count()
    )
    matrix = vector_counts.orderBy("grade", "entries").toArrow()
    entries = matrix["entries"].combine_chunks()
    weights, thresholds = fit_cumulative_logit(
        rows=entries.value_parent_indices().to_numpy(),
        columns=entries.flatten().field("column").to_numpy(),
        values=entries.flatten().field("value").to_numpy(),
        levels=np.searchsorted(grades, matrix["grade"].to_numpy()),
        copies=matrix["count"].to_numpy(),
        penalty=penalty,
    )
    nonzero_weights = {
        name: float(weight)
        for name, weight in zip(feature_names, weights, strict=True)
        if weight > 0
    }
    return SeverityModel(nonzero_weights, grades, thresholds.tolist())


def score_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Add ``expected_severity``, ``toxic_probability``, the median ``grade``, and ``toxic`` (``grade > 0``).

    Each row is scored independently on its full text, with null text treated as empty. Input columns that share a
    name with an output column are overwritten. Duplicate rows are preserved, and empty input gives empty output.
    """
    scored = stash_columns(
        docs, prediction=make_row_udf(model.predict, PREDICTION_SCHEMA)(text_or_empty())
    )
    outputs = columns_by_name(
        "prediction.expected_severity",
        "prediction.toxic_probability",
        "prediction.grade",
    )
    return restore_columns(
        scored, docs, {**outputs, "toxic": F.col("prediction.grade") > 0}
    )


def fit_cumulative_logit(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    levels: np.ndarray,
    copies: np.ndarray,
    penalty: float,
    num_steps: int = 800,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds to a sparse matrix by maximizing the penalized likelihood with projected Adam.

    The parameter vector holds the weights, the first threshold and the gaps between consecutive thresholds.
    Constraining the gaps to be positive keeps the thresholds ordered.
    """
    num_features = columns.max(initial=-1) + 1
    num_thresholds = levels.max()
    level_cdf = np.cumsum(np.bincount(levels, copies))[:-1] / copies.sum()
    parameters = np.concatenate(
        [
            np.zeros(num_features),
            np.diff(np.log(level_cdf / (1 - level_cdf)), prepend=0),
        ]
    )
    min_values = np.concatenate(
        [np.zeros(num_features), [-np.inf], np.full(num_thresholds - 1, 1e-3)]
    )
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, num_steps + 1):
        scores = np.bincount(rows, parameters[columns] * values, len(levels))
        bounds = np.concatenate(
            [[-np.inf], np.cumsum(parameters[num_features:]), [np.inf]]
        )
        lower, upper = bounds[levels], bounds[levels + 1]
        gap_term = 1 / np.expm1(upper - lower)
        grad_lower = copies * (_sigmoid(lower - scores) + gap_term)
        grad_upper = -copies * (_sigmoid(scores - upper) + gap_term)
        grad_weights = penalty - np.bincount(
            columns, (grad_lower + grad_upper)[rows] * values, num_features
        )
        grad_thresholds = (
            np.bincount(levels, grad_upper)[:-1] + np.bincount(levels, grad_lower)[1:]
        )
        gradient = np.concatenate(
            [grad_weights, np.cumsum(grad_thresholds[::-1])[::-1]]
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.95 * second_moment + 0.05 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-8)
        )
        parameters = np.maximum(
            parameters - 0.2 * (1 - step / num_steps) * direction, min_values
        )
    return parameters[:num_features], np.cumsum(parameters[num_features:])


def _select_features(
    examples: DataFrame, min_grade: int, toxic_rate: float, max_features: int
) -> list[str]:
    """Return the features significantly overrepresented in toxic texts, ordered by descending G statistic."""
    count_features = partial(
        _count_features, batch=partial(batch_of, arrow_schema(FEATURE_COUNTS_SCHEMA))
    )
    counts = examples.select(
        "text", (F.col("grade") > min_grade).alias("toxic")
    ).mapInArrow(count_features, FEATURE_COUNTS_SCHEMA)
    text_count = F.sum("texts")
    toxic_count = F.sum("toxic_texts")
    nontoxic_count = text_count - toxic_count
    g_statistic = 2 * toxic_count * F.log(toxic_count / (text_count * toxic_rate))
    g_statistic += (
        2
        * nontoxic_count
        * F.log(F.greatest(nontoxic_count, F.lit(1)) / (text_count * (1 - toxic_rate)))
    )
    feature_scores = counts.groupBy("feature").agg(
        F.when(toxic_count > text_count * toxic_rate, g_statistic).alias("evidence")
    )
    ranked_features = feature_scores.filter(
        F.col("evidence") >= MIN_G_STATISTIC
    ).orderBy(F.desc("evidence"), "feature")
    return [row.feature for row in ranked_features.limit(max_features).collect()]


def _count_features(batches: Iterator, batch: Callable) -> Iterator:
    for examples in batched(iter_rows(batches), TEXT_BATCH_SIZE):
        text_counts, toxic_counts = Counter(), Counter()
        for text, is_toxic in examples:
            features = set(_extract_features(text))
            text_counts.update(features)
            if is_toxic:
                toxic_counts.update(features)
        yield batch(
            feature=list(text_counts),
            texts=list(text_counts.values()),
            toxic_texts=[toxic_counts[name] for name in text_counts],
        )


def _extract_words(text: str) -> set[str]:
    return set(WORD.findall(text.lower()))


def _extract_features(text: str) -> list[str]:
    """Return each distinct word and its prefixes. A trailing space distinguishes a word from an identical prefix."""
    words = _extract_words(text)
    features = [word + " " for word in words]
    for length in PREFIX_LENGTHS:
        words = [word for word in words if len(word) > length]
        features += [word[:length] for word in words]
    return features


def _compute_feature_values(text: str, vocabulary: Collection[str]) -> dict[str, float]:
    """Map each in-vocabulary feature of a text to the log-scaled count of distinct words that have it."""
    return {
        name: math.log2(1 + count)
        for name, count in Counter(
            filter(vocabulary.__contains__, _extract_features(text))
        ).items()
    }


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
