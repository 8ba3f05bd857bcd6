"""Population drift against a baseline, measured by the population stability index (PSI)."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.operators.binning import DEFAULT_BINS, Binning
from creditloom.operators.woe import log_ratio


def population_drift(
    baseline: DataFrame,
    current: DataFrame,
    features: Sequence[str],
    period_col: str,
    bins: int = DEFAULT_BINS,
) -> DataFrame:
    """Compute ``row_count`` and ``drift`` (PSI) per numeric feature and period of ``current``.

    Both tables are binned at the baseline's quantiles. A drift of 0 means they have the same
    proportion of rows in every bin.
    """
    binning = Binning.by_quantiles(baseline, features, bins)
    count = F.count("*").alias("count")
    total = F.sum("count")
    bin_counts = [
        F.when(F.col("bin") == str(i), F.col("count")).otherwise(0) for i in range(bins)
    ]
    shares = F.array(*(F.sum(bin_count) / total for bin_count in bin_counts))
    expected = (
        binning.aggregate(baseline, count)
        .groupBy("feature")
        .agg(shares.alias("expected"))
    )
    observed = (
        binning.aggregate(current, count, by=[period_col])
        .groupBy("feature", period_col)
        .agg(total.alias("row_count"), shares.alias("observed"))
    )
    share_pairs = [(F.col("observed")[i], F.col("expected")[i]) for i in range(bins)]
    psi = reduce(add, ((obs - exp) * log_ratio(obs, exp) for obs, exp in share_pairs))
    # The aggregated baseline has one row per feature, so it is small enough to broadcast.
    joined = observed.join(F.broadcast(expected), "feature")
    return joined.select("feature", period_col, "row_count", psi.alias("drift"))
