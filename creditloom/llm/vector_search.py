"""Exact top-k inner product search over a table of M-tree pages.

Rows are hash-partitioned into shards of bounded size, with one tree per shard. Each pair of query
block and shard is searched separately, and only its top hits are shuffled for the final merge.
Nothing is broadcast or collected, and a vector shared by many rows is spread across all shards.

``build_index`` and ``search_index`` read (vec_id, embedding) and ignore other columns. Integer
components produce exact long scores; other types produce double scores. A row is skipped if its id
or vector is null, or if a component is null, non-finite or large enough to overflow a score.
Shorter vectors are treated as zero-padded.
"""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from creditloom.llm import mtree
from creditloom.llm.arrays import sizes_to_offsets
from creditloom.llm.staging import checkpoint_stage

SHARD_ROWS = 16_384
PAGE_ENTRIES = 64
BLOCK_QUERIES = 2_048
_MAX_SQUARED_NORM = {"bigint": 9.2e18, "double": 1e300}
_PAGE_ARRAY_FIELDS = mtree.Page._fields[1:]


def build_index(
    vectors: DataFrame, shard_rows: int = SHARD_ROWS, page_entries: int = PAGE_ENTRIES
) -> DataFrame:
    """Build an M-tree per shard and return one row per page. The index can be saved and reused.

    All valid rows are indexed after deduplication. Empty input produces an empty index.
    """
    if page_entries < 2:
        raise ValueError("A page must hold at least two entries.")
    element_type = _infer_element_type(vectors, "embedding")
    num_shards = max(math.ceil(vectors.count() / shard_rows), 1)

    def build_shard_index(rows: pa.Table) -> pa.Table:
        ids = rows["vec_id"].to_numpy()
        matrix = _to_padded_matrix(rows["embedding"])
        distinct_mask = ~pd.DataFrame(matrix).assign(vec_id=ids).duplicated().to_numpy()
        pages, sphere = mtree.bulk_load(
            ids[distinct_mask], matrix[distinct_mask], page_entries
        )
        scalar_columns = {
            "shard": pa.repeat(rows["shard"][0], len(pages)),
            "sphere": pa.repeat(sphere, len(pages)),
            "page": np.arange(len(pages)),
            "is_leaf": [page.is_leaf for page in pages],
        }
        array_columns = {
            name: _to_list_array([getattr(page, name) for page in pages])
            for name in _PAGE_ARRAY_FIELDS
        }
        return pa.table(scalar_columns | array_columns)

    sharded = _filter_valid_vectors(vectors, element_type).withColumn(
        "shard", _hash_bucket(num_shards)
    )
    return sharded.groupBy("shard").applyInArrow(
        build_shard_index,
        "shard long, sphere double, page long, is_leaf boolean, targets array<long>, "
        f"vectors array<{element_type}>, radii array<double>, parent_distances array<double>",
    )


def search_index(
    index: DataFrame, queries: DataFrame, k: int, block_queries: int = BLOCK_QUERIES
) -> DataFrame:
    """Return each query's top ``k`` matches by inner product as (query_id, rank, vec_id, score).

    Ranks start at 1, and ties are broken by ascending vec_id. Rows with the query's own id are
    excluded. A query with fewer than ``k`` candidates returns all of them. Queries are
    deduplicated, but different vectors with the same id are ranked separately.
    """
    element_type = _infer_element_type(index, "vectors")
    if k < 1 or (element_type, _infer_element_type(queries, "embedding")) == (
        "bigint",
        "double",
    ):
        raise ValueError(
            "k must be positive, and a whole-number index needs whole-number queries."
        )
    pages = checkpoint_stage(index)
    valid_queries = checkpoint_stage(
        _filter_valid_vectors(queries, element_type).distinct()
    )
    num_shards = (pages.agg(F.max("shard")).first()[0] or 0) + 1
    num_blocks = max(math.ceil(valid_queries.count() / block_queries), 1)
    score_type = pa.int64() if element_type == "bigint" else pa.float64()
    hit_types = {"query_id": pa.int64(), "variant": pa.int64(), "vec_id": pa.int64()}
    hit_schema = pa.schema(hit_types | {"score": score_type})

    def search_shard(shard_pages: pa.Table, query_block: pa.Table) -> pa.Table:
        if not shard_pages.num_rows or not query_block.num_rows:
            return hit_schema.empty_table()
        tree = _deserialize_pages(shard_pages)
        query_ids = query_block["vec_id"].to_numpy()
        matrix = _to_padded_matrix(query_block["embedding"], tree[0].vectors.shape[1])
        hits = mtree.search(
            tree, shard_pages["sphere"][0].as_py(), query_ids, matrix, k
        )
        variants = query_block["variant"].take(hits.queries)
        return pa.table(
            [query_ids[hits.queries], variants, hits.ids, hits.scores], hit_schema
        )

    grouped_pages = pages.withColumn("block", _explode_bucket_ids(num_blocks)).groupBy(
        "shard", "block"
    )
    bucketed_queries = valid_queries.withColumns(
        {"block": _hash_bucket(num_blocks), "variant": F.xxhash64("embedding")}
    )
    hits = grouped_pages.cogroup(
        bucketed_queries.withColumn("shard", _explode_bucket_ids(num_shards)).groupBy(
            "shard", "block"
        )
    ).applyInArrow(
        search_shard, f"query_id long, variant long, vec_id long, score {element_type}"
    )
    rank_window = Window.partitionBy("query_id", "variant").orderBy(
        F.desc("score"), "vec_id"
    )
    ranked = hits.select(
        "query_id", F.row_number().over(rank_window).alias("rank"), "vec_id", "score"
    )
    return ranked.where(F.col("rank") <= k)


def quantize(embedding: Column, scale: int) -> Column:
    """Quantize each component to floor(scale * x), or null if non-finite or out of range."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**62, F.floor(scaled))

    return F.transform(embedding, quantize_component)


def _infer_element_type(df: DataFrame, column: str) -> str:
    is_integral = isinstance(df.schema[column].dataType.elementType, IntegralType)
    return "bigint" if is_integral else "double"


def _filter_valid_vectors(vectors: DataFrame, element_type: str) -> DataFrame:
    """Keep rows with a non-null id and a squared norm below the overflow limit.

    The norm check also drops vectors with null or NaN components: a null makes the squared norm
    null, and Spark orders NaN above every number.
    """
    components = F.col("embedding").cast("array<double>")
    squared_norm = F.aggregate(components, F.lit(0.0), lambda acc, x: acc + x * x)
    valid_vectors = vectors.where(
        F.isnotnull("vec_id") & (squared_norm < _MAX_SQUARED_NORM[element_type])
    )
    return valid_vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast(f"array<{element_type}>")
    )


def _hash_bucket(num_buckets: int) -> Column:
    return F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(num_buckets))


def _explode_bucket_ids(num_buckets: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(num_buckets - 1)))


def _to_padded_matrix(vectors: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Stack vectors into a zero-padded matrix.

    Components beyond ``width`` are dropped because they would only be multiplied by zero.
    """
    lengths = pc.list_value_length(vectors).to_numpy()
    components = pc.list_flatten(vectors)
    column_idx = np.arange(max(lengths.max(), width or 1))
    matrix = np.zeros(
        (len(lengths), len(column_idx)), components.type.to_pandas_dtype()
    )
    matrix[column_idx < lengths[:, None]] = components.to_numpy()
    return matrix[:, :width]


def _to_list_array(arrays: list[np.ndarray]) -> pa.Array:
    offsets = sizes_to_offsets([array.size for array in arrays]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(arrays, axis=None))


def _deserialize_pages(shard_pages: pa.Table) -> list[mtree.Page]:
    pages = []
    for is_leaf, *array_fields in zip(
        *shard_pages.sort_by("page").select(mtree.Page._fields).columns
    ):
        targets, vectors, *distances = (
            field.values.to_numpy() for field in array_fields
        )
        pages.append(
            mtree.Page(
                is_leaf.as_py(), targets, vectors.reshape(len(targets), -1), *distances
            )
        )
    return pages
