"""Classify paragraphs by licence family, using logistic regression over sparse word n-grams.

The ``unknown`` class covers ordinary prose and licences outside the model's families. Probabilities are
calibrated on held-out paragraphs. A predicted family is confirmed only if the paragraph also contains most of the
bigrams in one of that family's templates.

The model is fitted on a small labelled dataset and embedded in the query plan as literals. Only built-in Spark
functions run on the corpus, and paragraphs with no in-vocabulary n-grams are dropped before any shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arrbook.llm.columns import typed_literal, document_key, text_or_empty
from arrbook.llm.fitting import minimize_adam
from arrbook.llm.license_texts import UNKNOWN_FAMILY, build_labelled_paragraphs

MIN_PROBABILITY = 0.5
MIN_TEMPLATE_OVERLAP = 0.6
MAX_NGRAMS = 50_000

# A line break ends a paragraph, unless the line was wrapped after a letter or comma.
_PARAGRAPH_BREAK_PATTERN = r"\n(?<![\p{L},]\n)(?<![\p{L},]\r\n)"
# N-grams made up entirely of these English stop words carry no licence signal.
_STOP_WORDS = frozenset(
    "a an and are as at be by for from in is it of on or that the this to was with".split()
)
_FOLDS, _PENALTY = 4, 1e-4


@dataclass(frozen=True)
class LicenseModel:
    """Calibrated ``weights`` per n-gram and family, and each family's templates as lists of bigram indices."""

    families: list[str]
    grams: list[str]
    weights: list[list[float]]
    biases: list[float]
    templates: list[list[list[int]]]


def fit_license_model(
    spark: SparkSession, training_data: Sequence[tuple[str, str]] | None = None
) -> LicenseModel:
    """Fit on ``(family, paragraph)`` pairs, by default the built-in ones, with at most ``MAX_NGRAMS`` n-grams."""
    training_data = training_data or build_labelled_paragraphs()
    paragraphs = F.explode(
        typed_literal([paragraph for _, paragraph in training_data], "array<string>")
    ).alias("paragraph")
    rows = (
        spark.range(1, numPartitions=1)
        .select(paragraphs)
        .select(_words())
        .select(_ngrams())
        .collect()
    )
    ngram_sets = [
        {
            ngram
            for ngram in row[0]
            if ngram and not _STOP_WORDS.issuperset(ngram.split())
        }
        for row in rows
    ]
    vocabulary = {
        ngram: index for index, ngram in enumerate(sorted(set().union(*ngram_sets)))
    }
    if len(vocabulary) > MAX_NGRAMS:
        raise ValueError(f"The labelled paragraphs hold more than {MAX_NGRAMS} n-grams")
    families = [
        UNKNOWN_FAMILY,
        *sorted({family for family, _ in training_data} - {UNKNOWN_FAMILY}),
    ]
    examples = [sorted(vocabulary[ngram] for ngram in ngrams) for ngrams in ngram_sets]
    labels = [families.index(family) for family, _ in training_data]
    templates = [[] for _ in families]
    for ngrams, label in zip(ngram_sets, labels):
        bigrams = sorted(vocabulary[ngram] for ngram in ngrams if " " in ngram)
        if bigrams and families[label] != UNKNOWN_FAMILY:
            templates[label].append(bigrams)

    # Add empty and single-word negative examples, since an isolated word in prose does not indicate a licence.
    negatives = [
        [],
        *([index] for ngram, index in vocabulary.items() if " " not in ngram),
    ]
    weights, biases = _fit_calibrated_classifier(
        examples + negatives, np.array(labels + [0] * len(negatives)), len(vocabulary)
    )
    return LicenseModel(
        families,
        list(vocabulary),
        weights.round(4).tolist(),
        biases.tolist(),
        templates,
    )


def scan_licenses(docs: DataFrame, model: LicenseModel | None = None) -> DataFrame:
    """Return each row's ``doc_id``, its sorted confirmed ``licenses``, and all ``findings`` in paragraph order.

    A finding is a paragraph (indexed from 0) whose predicted ``family`` is not unknown and has a ``probability``
    of at least ``MIN_PROBABILITY``. It also records its ``template_share`` and whether it is ``confirmed``. Null
    and empty texts have no findings. Duplicate rows are preserved, and other columns are ignored.
    """
    model = model or fit_license_model(docs.sparkSession)
    finding = F.struct(
        "paragraph", "family", "probability", "template_share", "confirmed"
    )
    doc_findings = (
        _classify_paragraphs(_extract_ngram_features(docs, model), model)
        .groupBy("document")
        .agg(
            F.sort_array(
                F.collect_set(F.when(F.col("confirmed"), F.col("family")))
            ).alias("licenses"),
            F.sort_array(F.collect_list(finding)).alias("findings"),
        )
    )
    joined = docs.select("doc_id", document_key()).join(
        doc_findings, "document", "left"
    )
    return joined.select(
        "doc_id",
        *(F.coalesce(name, F.array()).alias(name) for name in ("licenses", "findings")),
    )


def _words() -> Column:
    return F.regexp_extract_all(F.lower("paragraph"), F.lit(r"[\p{L}\p{N}]+"), 0).alias(
        "words"
    )


def _ngrams() -> Column:
    """Return the unigrams and bigrams of ``words``. The last word has no successor, so its bigram is null."""
    next_words = F.slice("words", 2, F.size("words"))
    return F.concat(
        "words",
        F.zip_with(
            "words",
            next_words,
            lambda word, next_word: F.concat(word, F.lit(" "), next_word),
        ),
    )


def _extract_ngram_features(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """Return each paragraph's sparse ``features`` as vocabulary indices, omitting paragraphs that have none."""
    indexed_ngrams = F.posexplode(typed_literal(model.grams, "array<string>")).alias(
        "feature", "gram"
    )
    vocabulary = docs.sparkSession.range(1, numPartitions=1).select(indexed_ngrams)
    texts = docs.select(document_key(), text_or_empty().alias("text"))
    paragraphs = texts.select(
        "document",
        F.posexplode(F.split("text", _PARAGRAPH_BREAK_PATTERN)).alias(
            "number", "paragraph"
        ),
    )
    words = paragraphs.select("document", "number", _words())
    ngrams = words.select(
        "document",
        F.col("number").alias("paragraph"),
        F.explode(_ngrams()).alias("gram"),
    )
    by_paragraph = ngrams.join(F.broadcast(vocabulary), "gram").groupBy(
        "document", "paragraph"
    )
    return by_paragraph.agg(F.sort_array(F.collect_set("feature")).alias("features"))


def _classify_paragraphs(paragraphs: DataFrame, model: LicenseModel) -> DataFrame:
    """Keep the paragraphs predicted to belong to a known family and score them against that family's templates."""
    weights = typed_literal(model.weights, "array<array<double>>")
    logits = F.aggregate(
        "features",
        typed_literal(model.biases, "array<double>"),
        lambda acc, feature: F.zip_with(
            acc, weights[feature], lambda total, weight: total + weight
        ),
    )
    # Exploding a single-element array blocks pushdown of the filter below, which would recompute the logits.
    scored = paragraphs.withColumn("logits", F.explode(F.array(logits))).withColumn(
        "best", F.array_max("logits")
    )
    sum_exp = F.aggregate(
        "logits", F.lit(0.0), lambda acc, logit: acc + F.exp(logit - F.col("best"))
    )
    label = (F.array_position("logits", F.col("best")) - 1).cast("int")
    predicted = scored.withColumns({"label": label, "probability": 1 / sum_exp}).filter(
        (F.col("label") != model.families.index(UNKNOWN_FAMILY))
        & (F.col("probability") >= MIN_PROBABILITY)
    )
    templates = typed_literal(model.templates, "array<array<array<int>>>")[
        F.col("label")
    ]
    overlaps = F.transform(
        templates,
        lambda bigrams: F.size(F.array_intersect(bigrams, "features"))
        / F.size(bigrams),
    )
    family = typed_literal(model.families, "array<string>")[F.col("label")]
    with_overlap = predicted.withColumns(
        {"family": family, "template_share": F.array_max(overlaps)}
    )
    return with_overlap.withColumn(
        "confirmed", F.col("template_share") >= MIN_TEMPLATE_OVERLAP
    )


def _fit_calibrated_classifier(
    examples: list[list[int]], labels: np.ndarray, num_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and biases, calibrated with a temperature and an ``unknown`` offset fitted on out-of-fold logits."""
    targets = np.eye(labels.max() + 1)[labels]
    folds = np.random.default_rng(0).permutation(len(labels)) % _FOLDS
    features = _SparseBinaryMatrix(examples, num_features)
    held_out_logits = np.zeros(targets.shape)
    for fold in range(_FOLDS):
        weights, biases = _fit_logistic_regression(features, targets, folds != fold)
        held_out_logits[folds == fold] = (features.times(weights) + biases)[
            folds == fold
        ]
    unknown_mask = np.eye(targets.shape[1])[0]

    def gradient(log_scale: np.ndarray, offset: np.ndarray) -> list[np.ndarray]:
        scaled_logits = np.exp(log_scale) * held_out_logits
        errors = _softmax(scaled_logits + offset * unknown_mask) - targets
        return [
            np.sum(errors * scaled_logits) + log_scale,
            np.sum(errors * unknown_mask) + offset,
        ]

    log_scale, offset = minimize_adam(gradient, [(1,), (1,)], steps=100, rate=0.1)
    weights, biases = _fit_logistic_regression(features, targets, folds >= 0)
    return (
        np.exp(log_scale) * weights,
        np.exp(log_scale) * biases + offset * unknown_mask,
    )


class _SparseBinaryMatrix:
    """A sparse binary matrix in coordinate (COO) format."""

    def __init__(self, rows: list[list[int]], width: int) -> None:
        self.height, self.width = len(rows), width
        self._rows = np.repeat(np.arange(len(rows)), [len(row) for row in rows])
        self._columns = np.array([column for row in rows for column in row], int)

    def times(self, dense: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [
                np.bincount(self._rows, column[self._columns], self.height)
                for column in dense.T
            ]
        )

    def transposed_times(self, dense: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [
                np.bincount(self._columns, column[self._rows], self.width)
                for column in dense.T
            ]
        )


def _fit_logistic_regression(
    features: _SparseBinaryMatrix, targets: np.ndarray, train_mask: np.ndarray
) -> list[np.ndarray]:
    """Fit L2-regularized multinomial logistic regression on the rows selected by ``train_mask``."""

    def gradient(weights: np.ndarray, biases: np.ndarray) -> list[np.ndarray]:
        errors = (
            (_softmax(features.times(weights) + biases) - targets)
            * train_mask[:, None]
            / train_mask.sum()
        )
        return [
            features.transposed_times(errors) + _PENALTY * weights,
            errors.sum(axis=0),
        ]

    return minimize_adam(
        gradient,
        [(features.width, targets.shape[1]), targets.shape[1:]],
        steps=100,
        rate=0.3,
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
