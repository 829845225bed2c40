"""A naive Bayes classifier that predicts agent-assigned ticket themes from the ticket text."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrbook.functions.months import date_to_month_number, utc_date
from arrbook.functions.text import words

_HASH_BUCKETS = 2**16
# Most hash buckets are empty, so add-one smoothing would overwhelm the counts of rare themes.
_SMOOTHING = 0.05


def split_tickets(tickets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split distinct tickets into a training set (labelled, opened before the latest UTC month) and the rest."""
    opened_month = date_to_month_number(utc_date("opened_at"))
    is_training = F.col("theme").isNotNull() & (
        opened_month < tickets.agg(F.max(opened_month)).scalar()
    )
    columns = ("ticket_id", "theme", "body")
    training = tickets.filter(is_training)
    holdout = tickets.filter(~is_training)
    return training.select(*columns).distinct(), holdout.select(*columns).distinct()


def train_theme_model(training: DataFrame, model_path: str) -> None:
    """Fit and save the classifier. Requires at least one labelled ticket; the saved model needs no labels."""
    label_indexer = StringIndexer(
        inputCol="theme", outputCol="label", stringOrderType="alphabetAsc"
    ).fit(training)
    stages = [
        HashingTF(
            inputCol="terms",
            outputCol="features",
            numFeatures=_HASH_BUCKETS,
            binary=True,
        ),
        NaiveBayes(smoothing=_SMOOTHING),
        IndexToString(
            inputCol="prediction",
            outputCol="predicted_theme",
            labels=label_indexer.labels,
        ),
    ]
    examples = label_indexer.transform(training).withColumn("terms", _weighted_terms())
    Pipeline(stages=stages).fit(examples).write().overwrite().save(model_path)


def predict_themes(tickets: DataFrame, model_path: str) -> DataFrame:
    """Predict each ticket's theme from its body alone, using the saved model."""
    predictions = PipelineModel.load(model_path).transform(
        tickets.withColumn("terms", _weighted_terms())
    )
    return predictions.select("ticket_id", "theme", "predicted_theme")


def _weighted_terms() -> Column:
    """Tokenize the body, weighting the first sentence 3x because tickets usually open with the main issue."""
    body = F.coalesce("body", F.lit(""))
    first_sentence = words(F.regexp_extract(body, r"[^.!?\n]+", 0))
    prefixed = F.transform(
        first_sentence,
        lambda word: F.array(*(F.concat(F.lit(prefix), word) for prefix in "12")),
    )
    return F.concat(words(body), F.flatten(prefixed))
