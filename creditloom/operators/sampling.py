"""Deterministic sampling and train/test splits.

Rows are selected by hashing the seed with each row's unique key, so results are independent of row
order and partitioning, and are stable across task retries.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.operators.ordering import top_n_rows

DEFAULT_SEED = 42
TRAIN, TEST = "train", "test"
_HASH_BUCKET_BITS = 14


@dataclass(frozen=True)
class TrainTestSplit:
    """A DataFrame with a ``data_split`` column, and the class counts of the train and test sets."""

    rows: DataFrame
    train_sizes: dict[int, int]
    test_sizes: dict[int, int]

    def side(self, split_name: str) -> DataFrame:
        """Return the rows of the ``TRAIN`` or ``TEST`` split."""
        return self.rows.where(F.col("data_split") == split_name)


def sample_rows(
    df: DataFrame, key_col: str, n: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample ``n`` rows uniformly without replacement, numbered by ``draw_no``."""
    return top_n_rows(
        df, n, "draw_no", _sampling_hash("sample", seed, key_col), key_col
    )


def stratified_split(
    df: DataFrame,
    key_col: str,
    label_col: str,
    test_fraction: float = 0.2,
    seed: int = DEFAULT_SEED,
) -> TrainTestSplit:
    """Hold out exactly ``test_fraction`` of the rows, rounded up, preserving class proportions.

    Within each class, the rows with the lowest hashes form the test set. Counting rows in 16,384
    hash buckets locates the bucket containing the cutoff, so only that bucket is sorted and the
    split itself is a comparison with a literal. Labels must be non-null and low-cardinality, and
    ``df`` should be materialized.
    """
    row_hash = _sampling_hash("split", seed, key_col)
    bucket_id = F.shiftright(row_hash, 64 - _HASH_BUCKET_BITS)
    histogram = (
        df.groupBy(label_col, bucket_id.alias("slice_no")).count().toArrow().to_pandas()
    )
    bucket_counts = {
        int(label): class_histogram.set_index("slice_no")["count"].sort_index()
        for label, class_histogram in histogram.groupby(label_col)
    }
    class_sizes = {label: int(counts.sum()) for label, counts in bucket_counts.items()}
    test_counts = _allocate_test_counts(class_sizes, test_fraction)

    cutoff_rank = F.lit(None)
    for label, counts in bucket_counts.items():
        cumulative_counts = counts.cumsum()
        cutoff_bucket = int(
            cumulative_counts.index[cumulative_counts.searchsorted(test_counts[label])]
        )
        rank = test_counts[label] - int(
            cumulative_counts[cutoff_bucket] - counts[cutoff_bucket]
        )
        in_cutoff_bucket = (F.col(label_col) == label) & (bucket_id == cutoff_bucket)
        cutoff_rank = F.when(in_cutoff_bucket, rank).otherwise(cutoff_rank)
    rank = F.row_number().over(
        Window.partitionBy(label_col, bucket_id).orderBy(row_hash, key_col)
    )
    candidates_df = df.where(cutoff_rank.isNotNull()).withColumn(
        "_last", rank == cutoff_rank
    )

    is_test = F.lit(False)
    for label, cutoff_hash, cutoff_key in (
        candidates_df.where("_last").select(label_col, row_hash, key_col).collect()
    ):
        within_cutoff = (row_hash < cutoff_hash) | (
            (row_hash == cutoff_hash) & (F.col(key_col) <= cutoff_key)
        )
        is_test |= (F.col(label_col) == label) & within_cutoff
    return TrainTestSplit(
        df.withColumn("data_split", F.when(is_test, TEST).otherwise(TRAIN)),
        {
            label: size - test_counts[label]
            for label, size in class_sizes.items()
            if size > test_counts[label]
        },
        {label: count for label, count in test_counts.items() if count},
    )


def _sampling_hash(salt: str, seed: int, key_col: str) -> Column:
    return F.xxhash64(F.lit(f"{salt}:{seed}"), key_col)


def _allocate_test_counts(
    class_sizes: Mapping[int, int], test_fraction: float
) -> dict[int, int]:
    """Allocate test rows across classes using the largest remainder method."""
    total = sum(class_sizes.values())
    test_size = math.ceil(Fraction(test_fraction).limit_denominator(10**9) * total)
    test_counts = {
        label: size * test_size // total for label, size in class_sizes.items()
    }
    labels_by_remainder = sorted(
        class_sizes,
        key=lambda label: (-(class_sizes[label] * test_size % total), label),
    )
    for label in labels_by_remainder[: test_size - sum(test_counts.values())]:
        test_counts[label] += 1
    return test_counts
