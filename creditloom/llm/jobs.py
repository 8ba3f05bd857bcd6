"""Jobs that apply each corpus operator, with its production settings, to a whole table."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.errors import MissingInputError
from creditloom.execution import ensure_min_partitions
from creditloom.llm import (
    chat,
    fingerprints,
    html_text,
    jaccard_join,
    mixing,
    quality,
    sentence_pieces,
    substring_dedup,
    token_counts,
    vector_search,
)
from creditloom.llm.arrays import WORD_PATTERN
from creditloom.sources.storage import join_path

BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"

# Production data mixture: the sources in each domain, and weights by domain, language and source.
DOMAIN_SOURCES = {
    "books": ("src1", "src2", "src3", "src4"),
    "news": ("src5", "src6", "src7", "src8", "src9"),
    "science": ("src10", "src11"),
}
OTHER_DOMAIN = "web"
MIXTURE = mixing.MixtureConfig(
    weights={
        "domain": {"web": 0.40, "books": 0.25, "news": 0.15, "science": 0.20},
        "lang": {"en": 5.0, "de": 2.0, "fr": 2.0, "es": 1.5},
        "source": {"src0": 3.0},
    },
    corpus_share=0.8,
    max_epochs=3,
)


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``<name>.parquet`` from ``folder``."""
    return spark.read.parquet(join_path(folder, f"{name}.parquet"))


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a vocabulary file's path in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    folder = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise MissingInputError(
            f"Pass the folder that holds {name}, or name it in TOKENIZER_DIR."
        )
    return os.path.join(folder, name)


def mixture_levels() -> dict[str, Column]:
    """Return the column expressions for a document's domain, language and source."""
    domain_cases = (
        F.when(F.col("source").isin(*sources), name)
        for name, sources in DOMAIN_SOURCES.items()
    )
    domain = F.coalesce(*domain_cases, F.lit(OTHER_DOMAIN))
    return {"domain": domain, "lang": F.col("lang"), "source": F.col("source")}


def format_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations with their training spans, dropping duplicates and prefixes of others."""
    return chat.format_chats(read_corpus_table(spark, data_dir, "conversations"))


def nearest_embeddings(
    spark: SparkSession,
    data_dir: str,
    k: int = 20,
    query_every: int = 20,
    scale: int = 64,
) -> DataFrame:
    """Find the exact top-k matches among all embeddings for each id divisible by ``query_every``.

    Components are first floored to multiples of 1 / ``scale``, so that scores are integers.
    """
    vectors = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", vector_search.quantize(F.col("embedding"), scale).alias("embedding")
    )
    queries = vectors.filter(F.col("vec_id") % query_every == 0)
    return vector_search.search_index(vector_search.build_index(vectors), queries, k)


def deduplicate_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages found in an earlier document, and return word counts and a digest."""
    docs = ensure_min_partitions(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    remaining_words = F.regexp_extract_all(
        F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN), 0
    )
    digest = F.sha2(F.array_join(remaining_words, " "), 256)
    return substring_dedup.remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard index of at least 0.75."""
    return jaccard_join.cluster_near_duplicates(
        ensure_min_partitions(read_corpus_table(spark, data_dir, "documents"))
    )


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages = ensure_min_partitions(read_corpus_table(spark, data_dir, "pages"))
    return html_text.extract_main_text(pages).select(
        "page_id", "url", "text", "n_chars"
    )


def count_document_tokens(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    context_tokens: int = 1024,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the context window."""
    docs = ensure_min_partitions(read_corpus_table(spark, data_dir, "documents"))
    docs_with_counts = token_counts.with_token_counts(
        docs, resolve_tokenizer_path(BYTE_BPE_FILE, tokenizer_dir)
    )
    return docs_with_counts.select(
        "doc_id",
        F.zeroifnull(F.octet_length("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > context_tokens).alias("over_limit"),
    )


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the production mixture, with one row per sampled document and epoch."""
    levels = mixture_levels()
    mixed_docs = mixing.mix_sources(
        read_corpus_table(spark, data_dir, "documents"), levels, MIXTURE
    )
    level_cols = (column.alias(name) for name, column in levels.items())
    return mixed_docs.select("doc_id", *level_cols, "epoch", "n_tokens")


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document."""
    docs = ensure_min_partitions(read_corpus_table(spark, data_dir, "documents"))
    return fingerprints.with_fingerprints(docs).select("doc_id", "fingerprint")


def select_quality_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document against those labelled high quality, and decide whether to keep it."""
    docs = ensure_min_partitions(read_corpus_table(spark, data_dir, "documents"))
    return quality.fit_selection(
        docs, read_corpus_table(spark, data_dir, "labels")
    ).decisions()


def encode_document_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids, and check that they decode back to its text."""
    model_path = resolve_tokenizer_path(PIECE_MODEL_FILE, tokenizer_dir)
    docs = ensure_min_partitions(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    decoded = sentence_pieces.decode(F.col("ids"), model_path)
    return sentence_pieces.encode_documents(docs, model_path).select(
        "doc_id",
        "n_tokens",
        "ids",
        (decoded == F.coalesce("text", F.lit(""))).alias("round_trip"),
    )
