"""Weight of Evidence (WoE) and Information Value (IV).

A bin's WoE is the log of its share of all good rows over its share of all bad rows, so positive
means lower risk. A feature's IV measures how much the two class distributions differ over its bins.
"""

from collections.abc import Collection
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.errors import MissingInputError
from creditloom.execution import checkpoint_to_storage, create_local_dataframe
from creditloom.functions.numbers import finite, rounded_sort_key
from creditloom.operators.binning import Binning, category_bin
from creditloom.operators.columns import available_columns
from creditloom.operators.lookups import translate
from creditloom.operators.ordering import rank_small_table
from creditloom.operators.sampling import DEFAULT_SEED
from creditloom.sources import storage
from creditloom.sources.tables import write_parquet

TARGET_COLUMN = "is_high_risk"
# Columns the target can be derived from, in priority order.
TARGET_SOURCES = (TARGET_COLUMN, "fraud_result", "amount")
# The transaction features that are screened and encoded.
CANDIDATE_FEATURES = (
    "amount",
    "txn_value",
    "transaction_hour",
    "transaction_dayofweek",
    "is_weekend",
    "amount_abs",
    "is_credit",
    "channel_id",
    "product_category",
    "country_code",
    "provider_id",
    "pricing_strategy",
)
# Conventional minimum IV thresholds for weak, medium and strong predictors.
PREDICTIVE_IV = 0.02
MEDIUM_IV = 0.1
STRONG_IV = 0.3
# Added to both shares so that a bin containing only one class has a finite WoE.
SMOOTHING = 1e-10


def log_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the smoothed log ratio of two proportions."""
    return F.log((numerator + SMOOTHING) / (denominator + SMOOTHING))


def iv_strength(iv: Column) -> Column:
    """Return the predictive strength category of an Information Value."""
    return (
        F.when(iv < PREDICTIVE_IV, "Not predictive")
        .when(iv < MEDIUM_IV, "Weak")
        .when(iv < STRONG_IV, "Medium")
        .otherwise("Strong")
    )


def derive_target(source: str, value: Column) -> Column:
    """Map a numeric value from one of the ``TARGET_SOURCES`` to 1 (bad), 0 (good) or null."""
    if source == "amount":
        return F.when(value < 0, 1).otherwise(0)
    return F.when(value == 1, 1).when(value == 0, 0)


def with_target(df: DataFrame, random_key: str | None = None) -> DataFrame:
    """Set ``is_high_risk`` from the first of the ``TARGET_SOURCES`` present in ``df``.

    If none is present, ``random_key`` enables a deterministic placeholder that labels about 10% of
    the keys as bad. Use it for dry runs only.
    """
    for source in TARGET_SOURCES:
        if source in df.columns:
            return df.withColumn(TARGET_COLUMN, derive_target(source, finite(source)))
    if random_key is None:
        raise MissingInputError(
            f"A target needs one of the columns {', '.join(TARGET_SOURCES)}."
        )
    hash_bucket = F.pmod(F.xxhash64(F.lit(DEFAULT_SEED), random_key), F.lit(10))
    return df.withColumn(TARGET_COLUMN, (hash_bucket == 0).cast("int"))


@dataclass(frozen=True)
class WoeEncoder:
    """A binning and a ``table`` of class counts and WoE for every bin that has labelled rows.

    The table stays a DataFrame because a categorical feature may have high cardinality.
    Its class shares and WoE are null if either class was missing from the training data.
    """

    binning: Binning
    table: DataFrame

    @classmethod
    def fit(
        cls, df: DataFrame, binning: Binning, target: str = TARGET_COLUMN
    ) -> "WoeEncoder":
        """Compute all bins' class counts and WoE in one pass, ignoring labels other than 0 or 1."""
        label = F.col(target)
        count_exprs = F.count_if(label == 0).alias("good"), F.count_if(
            label == 1
        ).alias("bad")
        counts = checkpoint_to_storage(
            binning.aggregate(df.filter(label.isin(0, 1)), *count_exprs)
        )
        # Every row falls in exactly one bin per feature, so any feature gives the class sizes.
        first_feature_counts = counts.filter(F.col("feature") == binning.features[0])
        class_sizes = first_feature_counts.agg(F.sum("good"), F.sum("bad")).first()
        total_good, total_bad = (
            F.lit(size if all(class_sizes) else None) for size in class_sizes
        )
        good, bad = F.col("good"), F.col("bad")
        pct_good = good / total_good
        pct_bad = bad / total_bad
        woe = log_ratio(pct_good, pct_bad)
        table = counts.select(
            "feature",
            "bin",
            "lower_edge",
            "upper_edge",
            (good + bad).alias("total"),
            good,
            bad,
            pct_good.alias("pct_good"),
            pct_bad.alias("pct_bad"),
            woe.alias("woe"),
            ((pct_good - pct_bad) * woe).alias("iv_component"),
        )
        return cls(binning, table)

    @property
    def encoded_columns(self) -> list[str]:
        """The names of the columns that :meth:`transform` adds."""
        return [f"{name}_woe" for name in self.binning.features]

    def evidence(self) -> DataFrame:
        """Return the bins with a non-null WoE: all of them, or none if a class was missing."""
        return self.table.filter(F.isnotnull("woe"))

    def information_values(self) -> DataFrame:
        """Return each feature's type, bin count, IV, strength, rank and, if selected, WoE name."""
        feature_types = [
            (name, "Numerical" if name in self.binning.edges else "Categorical")
            for name in self.binning.features
        ]
        feature_totals = self.table.groupBy("feature").agg(
            F.count("*").cast("int").alias("bin_count"),
            F.sum("iv_component").alias("iv"),
        )
        iv = F.col("iv")
        iv_df = (
            create_local_dataframe(
                self.table.sparkSession,
                feature_types,
                "feature string, feature_type string",
            )
            .join(feature_totals, "feature", "left")
            .fillna(0)
            .withColumn("strength", iv_strength(iv))
        )
        ranked_df = rank_small_table(
            iv_df, "iv_rank", rounded_sort_key(iv, 9).desc(), "feature"
        )
        selected_name = F.when(iv >= PREDICTIVE_IV, F.concat("feature", F.lit("_woe")))
        return ranked_df.withColumn("selected_name", selected_name)

    def selected_columns(self) -> dict[str, float]:
        """Map each encoded column that meets ``PREDICTIVE_IV`` to its IV, highest first."""
        selected_df = (
            self.information_values().dropna(subset="selected_name").orderBy("iv_rank")
        )
        return dict(selected_df.select("selected_name", "iv").collect())

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``<feature>_woe`` for every feature; bins without a fitted WoE get a neutral 0."""
        binning = self.binning
        woe_lookup = self.evidence().select("feature", "bin", "woe")
        # Numeric features have few bins, so are safe to collect; categorical ones may have many.
        numeric_bins = woe_lookup.filter(
            F.col("feature").isin(*binning.edges)
        ).collect()
        woe_columns = {}
        for name in binning.features:
            if name in binning.edges:
                woe_by_bin = {
                    row.bin: row.woe for row in numeric_bins if row.feature == name
                }
                woe = binning.by_interval(name, woe_by_bin)
            else:
                woe = F.col(f"{name}_woe")
            woe_columns[f"{name}_woe"] = F.coalesce(woe, F.lit(0.0))
        lookup_keys = {
            name: category_bin(name)
            for name in binning.features
            if name not in binning.edges
        }
        passthrough_columns = [name for name in df.columns if name not in woe_columns]
        return (
            translate(df, woe_lookup, lookup_keys)
            .withColumns(woe_columns)
            .select(*passthrough_columns, *woe_columns)
        )

    def save(self, directory: str) -> None:
        """Save the encoder to ``directory``."""
        write_parquet(self.table, storage.join_path(directory, "table.parquet"))
        path = storage.join_path(directory, "binning.json")
        storage.write_json(self.table.sparkSession, path, asdict(self.binning))

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> "WoeEncoder":
        """Load an encoder written by :meth:`save`."""
        binning = Binning(
            **storage.read_json(spark, storage.join_path(directory, "binning.json"))
        )
        return cls(
            binning, spark.read.parquet(storage.join_path(directory, "table.parquet"))
        )


def fit_woe_encoder(
    df: DataFrame, categorical: Collection[str] = (), target: str = TARGET_COLUMN
) -> WoeEncoder:
    """Fit quantile bins and WoE for the ``CANDIDATE_FEATURES`` present in ``df``."""
    features = available_columns(df, CANDIDATE_FEATURES)
    if not features:
        raise MissingInputError(
            f"None of the features {', '.join(CANDIDATE_FEATURES)} is there."
        )
    binning = Binning.by_quantiles(df, features, categorical=categorical)
    return WoeEncoder.fit(df, binning, target)
