"""Machine learning queries over the input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from debtdrift.learning import clusters, forecasts, suggestions
from debtdrift.operators.models import Models
from debtdrift.sources.documents import read_documents
from debtdrift.sources.tables import TableFolder

# Train/test split: outcomes up to this date are used for training, later ones for testing.
TRAINING_CUT_OFF = date(2024, 12, 31)


def high_risk_forecast(
    spark: SparkSession, data_dir: str, *, cut_off: date = TRAINING_CUT_OFF
) -> DataFrame:
    """Predict the probability that a company is high risk one year after each quarter."""
    return forecasts.high_risk_forecast(
        Models.open(spark, data_dir).credit_ratios, cut_off
    )


def ebitda_forecast(
    spark: SparkSession, data_dir: str, *, cut_off: date = TRAINING_CUT_OFF
) -> DataFrame:
    """Forecast each company's next-quarter EBITDA for use until actuals are published."""
    return forecasts.ebitda_forecast(
        Models.open(spark, data_dir).credit_ratios, cut_off
    )


def peer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster companies into at most five peer groups by leverage, coverage and trends."""
    return clusters.assign_peer_clusters(Models.open(spark, data_dir).ranked_companies)


def tag_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most similar measure for each unmapped concept and whether to add the concept."""
    inputs = TableFolder(spark, data_dir)
    return suggestions.suggest_tags(read_documents(inputs, "fact_docs"), inputs.rules)
