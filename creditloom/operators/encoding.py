"""Encode transactions as numeric features by imputation, standardization and one-hot encoding."""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.execution import checkpoint_to_storage, run_concurrently
from creditloom.operators.columns import count_categories
from creditloom.operators.preprocessing import Imputer, OneHotEncoder, Standardizer
from creditloom.operators.transactions import with_transaction_features
from creditloom.sources import storage
from creditloom.sources.tables import write_parquet

# Map source columns to their encoded column names. Numeric columns come first.
NUMERIC_ENCODINGS = {
    "amount": "amount_z",
    "txn_value": "value_z",
    "transaction_hour": "hour_z",
}
CATEGORY_ENCODINGS = {
    "channel_id": "channel_onehot",
    "product_category": "category_onehot",
}
ENCODED_COLUMNS = (*NUMERIC_ENCODINGS.values(), *CATEGORY_ENCODINGS.values())


@dataclass(frozen=True)
class TransactionEncoder:
    """Fitted imputer, scaler and one-hot encoder for encoding new transactions consistently."""

    imputer: Imputer
    scaler: Standardizer
    one_hot: OneHotEncoder

    @classmethod
    def fit(cls, transactions: DataFrame) -> "TransactionEncoder":
        """Fit medians and scaling for numeric columns, and modes and ordering for categories."""
        df = with_transaction_features(transactions)
        numeric_cols = list(NUMERIC_ENCODINGS)
        categorical_cols = list(CATEGORY_ENCODINGS)

        def fit_numeric() -> tuple[Imputer, Standardizer]:
            median_imputer = Imputer.fit_medians(df, numeric_cols)
            return median_imputer, Standardizer.fit(
                median_imputer.transform(df), numeric_cols
            )

        def fit_categorical() -> tuple[Imputer, OneHotEncoder]:
            frequencies = checkpoint_to_storage(count_categories(df, categorical_cols))
            return Imputer.fit_modes(frequencies), OneHotEncoder.fit(
                frequencies, categorical_cols
            )

        (median_imputer, scaler), (mode_imputer, one_hot) = run_concurrently(
            df.sparkSession, [fit_numeric, fit_categorical]
        )
        return cls(Imputer(median_imputer.fills | mode_imputer.fills), scaler, one_hot)

    def transform(self, transactions: DataFrame) -> DataFrame:
        """Add the derived features and the ``ENCODED_COLUMNS``."""
        column_map = NUMERIC_ENCODINGS | CATEGORY_ENCODINGS
        df = with_transaction_features(transactions).withColumn(
            "_sources", F.struct(*column_map)
        )
        encoded = self.one_hot.transform(
            self.scaler.transform(self.imputer.transform(df))
        )
        return (
            encoded.withColumnsRenamed(column_map)
            .select("*", "_sources.*")
            .drop("_sources")
        )

    def save(self, directory: str) -> None:
        """Save the encoder to ``directory``."""
        categories = self.one_hot.categories
        write_parquet(categories, storage.join_path(directory, "categories.parquet"))
        statistics = {
            "fills": self.imputer.fills,
            "scaler": asdict(self.scaler),
            "widths": self.one_hot.widths,
        }
        path = storage.join_path(directory, "statistics.json")
        storage.write_json(categories.sparkSession, path, statistics)

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> "TransactionEncoder":
        """Load an encoder written by :meth:`save`."""
        statistics = storage.read_json(
            spark, storage.join_path(directory, "statistics.json")
        )
        categories = spark.read.parquet(
            storage.join_path(directory, "categories.parquet")
        )
        return cls(
            Imputer(statistics["fills"]),
            Standardizer(**statistics["scaler"]),
            OneHotEncoder(categories, statistics["widths"]),
        )
