"""Many-to-one joins that handle heavily skewed join keys."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.execution import checkpoint_to_storage
from creditloom.functions.expressions import constant

MAX_BROADCAST_BYTES = 32 * 1024 * 1024
MAX_HOT_KEYS = 10_000
# Map literal lookups are linear scans, so a join is faster above this size.
MAX_INLINE_ENTRIES = 128
_KEY_SAMPLE_FRACTION = 0.01
_BYTES_PER_FIELD = 16
_NESTED_BYTES_PER_CHARACTER = 4


def lookup_join(
    fact_df: DataFrame,
    dim_df: DataFrame,
    join_key: str,
    how: str = "inner",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Inner or left join ``fact_df`` to ``dim_df``, which must be unique on ``join_key``.

    The dimension is broadcast if its estimated size is small enough. Otherwise, fact rows with hot
    keys are broadcast-joined to their dimension rows, and only the remaining, unskewed rows are
    shuffled. Hot keys are detected by sampling, which affects the join strategy but not the result.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"A lookup is an inner or left join, not {how!r}.")
    if _estimate_size_bytes(dim_df) <= max_broadcast_bytes:
        return fact_df.join(F.broadcast(dim_df), join_key, how)

    key_counts = (
        fact_df.select(join_key)
        .sample(_KEY_SAMPLE_FRACTION, seed=0)
        .groupBy(join_key)
        .count()
    )
    top_keys = key_counts.orderBy(F.desc("count")).limit(MAX_HOT_KEYS)
    # Both broadcasts have at most MAX_HOT_KEYS rows; no other key exceeds 1 / MAX_HOT_KEYS of the sample.
    hot_keys = F.broadcast(
        checkpoint_to_storage(top_keys.select(F.col(join_key).alias("_hot_key")))
    )
    is_hot = F.col(join_key).eqNullSafe(F.col("_hot_key"))
    hot_dim_df = F.broadcast(dim_df.join(hot_keys, is_hot, "left_semi"))
    hot_df = fact_df.join(hot_keys, is_hot, "left_semi").join(hot_dim_df, join_key, how)
    cold_df = fact_df.join(hot_keys, is_hot, "left_anti").join(dim_df, join_key, how)
    return hot_df.unionByName(cold_df)


def translate(
    df: DataFrame,
    lookup_df: DataFrame,
    key_exprs: Mapping[str, Column],
    max_inline_entries: int = MAX_INLINE_ENTRIES,
) -> DataFrame:
    """Look up one string key per feature in a fitted (feature, key, value) table.

    Adds a ``{feature}_{value}`` column for each entry of ``key_exprs``, null for unmatched keys.
    Features with few entries are inlined as map literals; the others use :func:`lookup_join`.
    """
    feature_col, key_col, value_col = lookup_df.columns
    map_type = f"map<string, {lookup_df.schema[value_col].dataType.simpleString()}>"
    entry_counts = dict(lookup_df.groupBy(feature_col).count().collect())
    inline_maps = {
        name: {}
        for name in key_exprs
        if entry_counts.get(name, 0) <= max_inline_entries
    }
    for name, key, value in lookup_df.filter(
        F.col(feature_col).isin(*inline_maps)
    ).collect():
        inline_maps[name][key] = value

    result_df = df.withColumns(
        {
            f"{name}_{value_col}": constant(mapping, map_type)[key_exprs[name]]
            for name, mapping in inline_maps.items()
        }
    )
    for name in key_exprs:
        if name not in inline_maps:
            feature_df = lookup_df.filter(F.col(feature_col) == name).select(
                key_col, value_col
            )
            keyed_df = result_df.withColumn("_key", key_exprs[name]).drop(
                f"{name}_{value_col}"
            )
            result_df = lookup_join(
                keyed_df, feature_df.toDF("_key", f"{name}_{value_col}"), "_key", "left"
            )
    return result_df.drop("_key")


def _estimate_size_bytes(df: DataFrame) -> int:
    row_bytes = F.lit(_BYTES_PER_FIELD * len(df.columns))
    for name, data_type in df.dtypes:
        if data_type in ("string", "binary"):
            row_bytes += F.zeroifnull(F.octet_length(name))
        elif "<" in data_type:
            row_bytes += (
                F.zeroifnull(F.octet_length(F.to_json(name)))
                * _NESTED_BYTES_PER_CHARACTER
            )
    return df.agg(F.sum(row_bytes)).first()[0] or 0
