"""Tests that joins, running totals, splits and samples are independent of data partitioning."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from creditloom.execution import create_local_dataframe
from creditloom.operators import lookups
from creditloom.operators.ordering import running_totals
from creditloom.operators.sampling import TEST, sample_rows, stratified_split
from tests.support import assert_tables_equal, to_pandas, records, session_settings


@pytest.fixture(scope="module")
def facts(spark):
    key = F.expr("CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id) END")
    return spark.range(30_000, numPartitions=8).select(
        key.alias("key"), F.lit(1).alias("copy")
    )


@pytest.fixture(scope="module")
def dimension(spark):
    key = F.expr("if(id = 0, 'hot', string(id))")
    return spark.range(20_000).select(key.alias("key"), F.array("id").alias("value"))


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("limit", [0, lookups.MAX_BROADCAST_BYTES])
def test_lookup_join_matches_plain_join_with_and_without_broadcast(
    facts, dimension, how, limit
):
    joined_df = lookups.lookup_join(
        facts, dimension, "key", how, max_broadcast_bytes=limit
    )
    assert_tables_equal(joined_df, facts.join(dimension, "key", how))


def test_hot_and_null_keys_do_not_skew_partitions(spark, facts, dimension):
    conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, conf):
        joined_df = lookups.lookup_join(
            facts, dimension, "key", "left", max_broadcast_bytes=0
        )
        partition_sizes = to_pandas(joined_df.groupBy(F.spark_partition_id()).count())[
            "count"
        ]
    assert partition_sizes.sum() == 30_000
    assert partition_sizes.max() < 30_000 / 8


@pytest.mark.parametrize("limit", [0, 1, 100])
def test_translate_gives_same_result_for_inline_literals_and_join(spark, limit):
    entries = [("a", "x", 1), ("a", "", 2), ("b", "x", 3)]
    lookup_df = create_local_dataframe(
        spark, entries, "feature string, key string, code int"
    )
    df = create_local_dataframe(
        spark, [("x", "x"), ("", "X"), (None, "")], "a string, b string"
    )
    keys = {"a": F.col("a"), "b": F.col("b"), "c": F.lit("x")}
    translated_df = lookups.translate(df, lookup_df, keys, max_inline_entries=limit)
    codes_df = translated_df.select("a_code", "b_code", "c_code")
    assert records(codes_df) == [(None, None, None), (1, 3, None), (2, None, None)]


def test_running_totals_match_window_function(spark):
    df = spark.range(5_000).selectExpr(
        "CASE WHEN id % 10 > 1 THEN 'big' WHEN id % 10 = 1 THEN 'small' END AS team",
        "0.5 + (id - 100) * 1e-12 AS score",
        "id % 7 AS points",
    )
    team_window = Window.partitionBy("team")
    expected_df = df.select(
        "*",
        F.sum("points")
        .over(team_window.orderBy(F.desc("score")))
        .alias("points_so_far"),
        F.sum("points").over(team_window).alias("points_overall"),
    )
    assert_tables_equal(running_totals(df, ["team"], "score", ["points"]), expected_df)


@pytest.mark.parametrize(
    "good, bad", [(70, 30), (1, 0), (1, 1), (9, 2), (40_000, 20_001)]
)
def test_stratified_split_holds_out_exact_fraction_per_class(spark, good, bad):
    df = spark.range(good + bad).selectExpr(
        "string(id) AS key", f"int(id < {bad}) AS label"
    )
    split = stratified_split(df, "key", "label")
    holdout_counts = to_pandas(split.side(TEST))["label"].value_counts().to_dict()
    test_size = -(-(good + bad) // 5)
    assert holdout_counts == split.test_sizes
    assert sum(holdout_counts.values()) == test_size
    assert abs(holdout_counts.get(1, 0) - test_size * bad / (good + bad)) < 1
    assert sum(split.train_sizes.values()) == good + bad - test_size


def test_split_and_sample_depend_only_on_seed(spark):
    df = spark.range(500).selectExpr("string(id) AS key", "int(id % 4 = 0) AS label")
    shuffled_df = df.orderBy(F.desc("key")).repartition(5)

    def split_and_sample(input_df, seed):
        split = stratified_split(input_df, "key", "label", seed=seed)
        return records(split.rows), records(sample_rows(input_df, "key", 20, seed))

    baseline = split_and_sample(df, 42)
    same_seed = split_and_sample(shuffled_df, 42)
    other_seed = split_and_sample(df, 1)
    assert baseline == same_seed
    assert baseline[0] != other_seed[0] and baseline[1] != other_seed[1]
    assert sorted(sample_rank for *_, sample_rank in baseline[1]) == list(range(1, 21))
