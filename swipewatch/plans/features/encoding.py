"""Feature encoding for vector-based models: category indexing, one-hot encoding and standardization."""

from pyspark.sql import DataFrame, SparkSession

from swipewatch.features.columns import NUMERIC_INPUTS
from swipewatch.features.scaling import Scaling
from swipewatch.features.vocabulary import Vocabulary
from swipewatch.models.store import ModelStore
from swipewatch.operators.joins import join_smaller
from swipewatch.plans.features.store import stored_features
from swipewatch.plans.features.views import serving_features
from swipewatch.session import run_concurrently
from swipewatch.sources.inputs import Inputs, read_input
from swipewatch.sources.schemas import ID_COLUMNS, LABEL_SCHEMA, USER_KEY
from swipewatch.sources.warehouse import Output, Warehouse


def save_history_vocabulary(warehouse: Warehouse, inputs: Inputs) -> Vocabulary:
    """Fit the vocabulary on the full history and save it as the model ``vocabulary``."""
    spark = warehouse.spark
    history = read_input(spark, inputs, "transactions_by_user").drop(
        "transaction_id", "amount", *LABEL_SCHEMA
    )
    patterns = read_input(spark, inputs, "user_profiles").select(
        *USER_KEY, "spending_pattern"
    )
    payments = join_smaller(history, patterns, USER_KEY, "left")
    with ModelStore(
        spark, warehouse.model_dir("vocabulary")
    ).new_version() as version_dir:
        return Vocabulary.fit(payments, version_dir)


def category_index(
    spark: SparkSession, inputs: Inputs, output: Output = None
) -> DataFrame:
    """Build and save the frequency-ordered vocabularies of the four categorical features."""
    return save_history_vocabulary(Warehouse.of(spark, output), inputs).entries()


def model_input_vectors(
    spark: SparkSession, inputs: Inputs, output: Output = None
) -> DataFrame:
    """Encode the topic's payments as sparse vectors, one-hot encoding categories with the history's vocabularies."""
    vocabulary, features = run_concurrently(
        spark,
        lambda: save_history_vocabulary(Warehouse.of(spark, output), inputs),
        lambda: serving_features(spark, inputs),
    )
    return vocabulary.one_hot(features)


def standardized_features(
    spark: SparkSession, inputs: Inputs, output: Output = None
) -> DataFrame:
    """Standardize the numeric features and save their means and standard deviations as the model ``scaling``."""
    warehouse = Warehouse.of(spark, output)
    features = stored_features(warehouse, inputs)
    scaler = Scaling.fit(features, NUMERIC_INPUTS)
    with ModelStore(spark, warehouse.model_dir("scaling")).new_version() as version_dir:
        scaler.save(spark, version_dir)
    return features.withColumns(scaler.standardized()).select(
        *ID_COLUMNS, *NUMERIC_INPUTS
    )
