"""Tests that checkpointing a stage preserves its rows and cleans up its shuffle files."""

from pathlib import Path

from creditloom.llm.staging import checkpoint_stage, settled_table
from creditloom.sources import storage


def list_shuffle_files(spark):
    block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    return {
        file
        for local_dir in block_manager.localDirsString()
        for file in Path(local_dir).rglob("shuffle_*")
    }


def test_staging_cleans_up_shuffle_and_temporary_files(spark):
    initial_files = list_shuffle_files(spark)
    checkpointed_df = checkpoint_stage(spark.range(100).repartition(3, "id"))
    assert list_shuffle_files(spark) <= initial_files
    with settled_table(checkpointed_df.repartition(2, "id")) as staged_df:
        assert list_shuffle_files(spark) <= initial_files
        assert len(staged_df.collect()) == 100
        staged_files = staged_df.inputFiles()
    assert not any(storage.exists(spark, file) for file in staged_files)
