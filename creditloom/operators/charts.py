"""Summary tables for histograms, density curves and scatter plots, small for any input size."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.execution import create_local_dataframe
from creditloom.functions.expressions import lookup_number
from creditloom.functions.numbers import equal_width_bin, finite
from creditloom.operators.columns import coerce_numeric, unpivot_numeric_columns
from creditloom.operators.quantiles import value_ranges

# Distance, in bandwidths, at which the Gaussian kernel underflows to exactly 0 in double precision.
_KERNEL_CUTOFF = 39


def histograms(
    df: DataFrame,
    specs: Sequence[tuple[str, int]],
    ranges: Mapping[str, tuple[float, float]] | None = None,
) -> DataFrame:
    """Compute equal-width histograms, including empty bins, for (column, bin count) pairs.

    A constant column's range is widened by 0.5 on each side; a column with no values produces no
    rows. Passing precomputed ``ranges`` avoids a scan.
    """
    if ranges is None:
        ranges = value_ranges(df, sorted({name for name, _ in specs}))
    specs = [(name, bins) for name, bins in specs if name in ranges]
    bin_exprs = [
        equal_width_bin(finite(name), *ranges[name], bins) for name, bins in specs
    ]
    binned_df = df.select(F.posexplode(F.array(*bin_exprs)).alias("chart_no", "bin_no"))
    counts_df = binned_df.groupBy("chart_no", "bin_no").agg(
        F.count("*").alias("row_count")
    )

    bin_rows = []
    for chart_idx, (name, bins) in enumerate(specs):
        low, high = ranges[name]
        if low == high:
            low, high = low - 0.5, high + 0.5
        edges = [low + (high - low) * i / bins for i in range(bins)] + [high]
        bin_rows += [(chart_idx, name, bins, i, *edges[i : i + 2]) for i in range(bins)]
    bins_df = create_local_dataframe(
        df.sparkSession,
        bin_rows,
        "chart_no int, column_name string, bin_count int, bin_no int, lower_edge double, "
        "upper_edge double",
    )
    filled_df = bins_df.join(counts_df, ["chart_no", "bin_no"], "left").fillna(
        0, ["row_count"]
    )
    return filled_df.select(*bins_df.columns[1:], "row_count")


def density_curves(
    df: DataFrame, columns: Sequence[str], num_points: int = 200
) -> DataFrame:
    """Compute an exact Gaussian KDE with Scott's bandwidth on a grid over each column's range.

    Duplicate values are aggregated first, and each distinct value is evaluated only at grid points
    within the kernel cutoff. A column with fewer than two distinct values produces no rows.
    """
    values_df = unpivot_numeric_columns(df, columns)
    value = F.col("value")
    stats_df = values_df.groupBy("column_name").agg(
        F.count("*"), F.stddev_samp(value), F.min(value), F.max(value)
    )
    kde_params = {
        name: (count, std * count**-0.2, low, high - low)
        for name, count, std, low, high in stats_df.collect()
        if low < high and std > 0
    }
    count, bandwidth, low, span = (
        lookup_number(
            F.col("column_name"),
            {name: params[i] for name, params in kde_params.items()},
        )
        for i in range(4)
    )
    max_idx = num_points - 1
    grid_value = low + span * F.col("point_no") / max_idx

    position = (value - low) / span * max_idx
    radius = _KERNEL_CUTOFF * bandwidth / span * max_idx
    support_points = F.sequence(
        F.floor(F.greatest(position - radius, F.lit(0))).cast("int"),
        F.ceil(F.least(position + radius, F.lit(max_idx))).cast("int"),
    )
    distance = (grid_value - value) / bandwidth
    mass_df = (
        values_df.filter(F.col("column_name").isin(*kde_params))
        .groupBy("column_name", "value")
        .count()
        .withColumn("point_no", F.explode(support_points))
        .select(
            "column_name",
            "point_no",
            (F.col("count") * F.exp(-distance * distance / 2)).alias("mass"),
        )
    )
    grid_df = create_local_dataframe(
        df.sparkSession,
        [
            (name, point_idx, 0.0)
            for name in kde_params
            for point_idx in range(num_points)
        ],
        "column_name string, point_no int, mass double",
    )
    density = F.sum("mass") / (count * bandwidth * math.sqrt(2 * math.pi))
    return (
        mass_df.unionByName(grid_df)
        .groupBy("column_name", "point_no")
        .agg(
            grid_value.alias("grid_value"),
            F.when(density < 1e-100, 0.0).otherwise(density).alias("density"),
        )
    )


def with_grid_cells(
    df: DataFrame, bin_columns: dict[str, str], bins: int = 50
) -> DataFrame:
    """Assign rows to grid cells; ``bin_columns`` maps each new bin column to its source column.

    Rows with a missing coordinate are dropped, and the grid spans the remaining rows.
    """
    axes = list(bin_columns.values())
    valid_df = coerce_numeric(df, axes).dropna(subset=axes)
    ranges = value_ranges(valid_df, axes)
    return valid_df.withColumns(
        {
            name: equal_width_bin(F.col(axis), *ranges.get(axis, (0.0, 0.0)), bins)
            for name, axis in bin_columns.items()
        }
    )
