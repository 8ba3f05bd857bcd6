"""Pipeline that turns raw documents into the token IDs of a training mixture.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages
except the last preserve the input columns, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.execution import ensure_min_partitions
from creditloom.llm import (
    jaccard_join,
    jobs,
    mixing,
    quality,
    sentence_pieces,
    substring_dedup,
)
from creditloom.sources.storage import join_path, new_shared_dir, scratch_folder


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select documents by importance resampling, dropping those that contain no words."""
    docs = ensure_min_partitions(docs)
    labels = jobs.read_corpus_table(spark, sf_dir, "labels")
    return quality.fit_selection(docs, labels).apply(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each group of exact or near duplicates, and deduplicate rows."""
    return jaccard_join.drop_near_duplicates(ensure_min_partitions(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages seen in earlier documents, update n_chars and drop documents this empties."""
    packed_df = ensure_min_partitions(docs).select(
        "doc_id", "text", F.struct("*").dropFields("text").alias("rest")
    )
    deduped_df = substring_dedup.remove_repeated_passages(packed_df)
    is_modified = F.col("n_removed") > 0
    n_chars = F.when(is_modified, F.length("text")).otherwise(F.col("rest.n_chars"))
    updated_row = (
        F.col("rest").withField("text", F.col("text")).withField("n_chars", n_chars)
    )
    should_keep = ~is_modified | (F.col("n_removed") < F.col("n_words"))
    return deduped_df.select(F.inline(F.when(should_keep, F.array(updated_row)))).to(
        docs.schema.toNullable()
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample documents to the mixture weights. A null language or source is a separate group."""
    packed_df = docs.select(
        "doc_id", "text", "lang", "source", F.struct("*").alias("document")
    )
    return mixing.mix_sources(packed_df, jobs.mixture_levels(), jobs.MIXTURE).select(
        "document.*"
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the text with its SentencePiece token IDs and count. Null text has no tokens."""
    model_path = jobs.resolve_tokenizer_path(jobs.PIECE_MODEL_FILE)
    return sentence_pieces.encode_documents(
        ensure_min_partitions(docs), model_path
    ).drop("text")


STAGES = [
    ("quality", keep_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("mixture", mix_to_target_weights),
    ("sentence_pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each to shared storage.

    Intermediate tables are deleted; only the final stage's output is retained.
    """
    docs = jobs.read_corpus_table(spark, sf_dir, "documents")
    with scratch_folder(spark, "corpus_stages") as staging_dir:
        staging_paths = [join_path(staging_dir, name) for name, _ in STAGES[:-1]]
        for (_, stage), path in zip(
            STAGES, [*staging_paths, new_shared_dir(spark, "corpus_tokens")]
        ):
            stage(spark, docs, sf_dir).write.parquet(path)
            docs = spark.read.parquet(path)
    return docs
