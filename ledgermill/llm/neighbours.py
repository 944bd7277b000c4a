"""Approximate nearest neighbour search by inner product over sharded HNSW graphs.

Vectors are hash-partitioned by id, so shards stay balanced for any vector distribution. Each shard
is searched separately and the results are merged. The index is a DataFrame with one row of flat
arrays per shard, which can be saved and loaded like any other table.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from ledgermill.llm.arrays import (
    lengths_to_offsets,
    flatten_lists,
    build_list_array,
    get_parent_indices,
    ranges,
    get_run_offsets,
)
from ledgermill.llm.frames import store
from ledgermill.llm.hnsw import NO_NODE, build_layers, scale_to_float32, search_layers
from ledgermill.operators.keys import deduplicate_by_key

_QUERY_BATCH_SIZE = 512
_SEARCH_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def _partition_valid_vectors(
    vectors: DataFrame, rows_per_partition: int
) -> tuple[DataFrame, int]:
    """Return the valid, deduplicated rows with a ``part`` column, and the partition count."""
    n_partitions = vectors.count() // rows_per_partition + 1
    is_finite = forall(
        "embedding", lambda x: coalesce(F.abs(x) < float("inf"), lit(False))
    )
    df = vectors.select(col("vec_id").cast("bigint"), "embedding")
    df = df.filter(is_finite & exists("embedding", lambda x: x != 0)).dropna(
        subset="vec_id"
    )
    df = deduplicate_by_key(df, ["vec_id"], "embedding")
    return (
        df.withColumn("part", pmod(xxhash64("vec_id"), n_partitions).cast("int")),
        n_partitions,
    )


def build_index(
    vectors: DataFrame, shard_size: int = 8192, degree: int = 16, beam_width: int = 100
) -> DataFrame:
    """Index (``vec_id``, ``embedding``) rows in shards of about ``shard_size`` rows.

    Each inserted node gets ``degree`` edges, chosen by a search that keeps ``beam_width``
    candidates. Identical vectors share a node. Rows are dropped if the id is null, or the vector is
    null, zero or has a null or non-finite component. Duplicate ids keep the vector that sorts
    first. Shorter vectors are zero-padded.
    """
    valid_df, _ = _partition_valid_vectors(vectors, shard_size)
    schema = f"""
        shard int, vectors {valid_df.schema["embedding"].dataType.simpleString()},
        vec_ids array<array<bigint>>, layer_sizes array<int>, neighbours array<array<int>>
    """

    def build(shard: pa.Table) -> pa.Table:
        return _build_shard(shard, degree, beam_width)

    # Shards are small in bytes but expensive to build, so avoid coalescing them into a few tasks.
    n_tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return store(
        valid_df.repartition(n_tasks, "part")
        .groupBy("part")
        .applyInArrow(build, schema)
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    beam_width: int = 128,
    block_size: int = 8192,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query (``vec_id``, ``embedding``).

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the inner product in double
    precision. The query's own id is excluded, and ties go to the smaller id. Each block of
    ``block_size`` queries searches every shard with a beam of ``beam_width`` nodes. Queries are
    filtered and deduplicated by the same rules as indexed rows.
    """
    blocks, n_blocks = _partition_valid_vectors(queries, block_size)
    max_shard_id = index.agg(F.max("shard")).first()[0] or 0
    shards = index.withColumn("part", explode(sequence(lit(0), lit(n_blocks - 1))))
    blocks = blocks.withColumn("shard", explode(sequence(lit(0), lit(max_shard_id))))

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not len(shard) or not len(block):
            return _SEARCH_RESULT_SCHEMA.empty_table()
        graph = _Shard(shard)
        starts = range(0, len(block), _QUERY_BATCH_SIZE)
        batches = (block.slice(start, _QUERY_BATCH_SIZE) for start in starts)
        return pa.concat_tables(
            graph.nearest(batch, k, max(beam_width, k + 1)) for batch in batches
        )

    n_tasks = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shards, blocks = (
        df.repartition(n_tasks, "shard", "part").groupBy("shard", "part")
        for df in (shards, blocks)
    )
    candidates = shards.cogroup(blocks).applyInArrow(
        search, "query_id bigint, vec_id bigint, score double"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _to_matrix(embeddings: pa.ChunkedArray, min_columns: int = 0) -> np.ndarray:
    values, offsets = flatten_lists(embeddings)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), max(min_columns, lengths.max())), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _build_shard(rows: pa.Table, degree: int, beam_width: int) -> pa.Table:
    unique_vectors, node_ids = np.unique(
        _to_matrix(rows["embedding"]), axis=0, return_inverse=True
    )
    permutation = np.random.default_rng(0).permutation(len(unique_vectors))
    vectors = unique_vectors[np.argsort(permutation)]
    node_ids = permutation[node_ids.ravel()]
    ids = rows["vec_id"].to_numpy()
    layers = build_layers(scale_to_float32(vectors), degree, beam_width)
    neighbours = np.concatenate([layer.ravel() for layer in layers])
    columns = {
        "vectors": vectors.ravel(),
        "vec_ids": build_list_array(
            ids[np.lexsort((ids, node_ids))], lengths_to_offsets(np.bincount(node_ids))
        ),
        "layer_sizes": np.array([len(layer) for layer in layers], np.int32),
        "neighbours": build_list_array(
            neighbours, lengths_to_offsets([layer.size for layer in layers])
        ),
    }
    shard_row = {
        name: build_list_array(values, np.array([0, len(values)]))
        for name, values in columns.items()
    }
    return pa.table({"shard": rows["part"][:1], **shard_row})


class _Shard:
    """A searchable HNSW graph deserialized from one index row."""

    def __init__(self, row: pa.Table) -> None:
        self._ids, self._id_bounds = flatten_lists(row["vec_ids"][0].values)
        self._vectors = flatten_lists(row["vectors"])[0].reshape(
            len(self._id_bounds) - 1, -1
        )
        self._navigable = scale_to_float32(self._vectors)
        layers = zip(
            row["neighbours"][0].values, row["layer_sizes"][0].as_py(), strict=True
        )
        self._layers = [
            layer.values.to_numpy().reshape(size, -1) for layer, size in layers
        ]

    def nearest(self, queries: pa.Table, k: int, beam_width: int) -> pa.Table:
        """Return this shard's top ``k`` matches for each query, with exact scores."""
        dimension = self._vectors.shape[1]
        query_vectors = _to_matrix(queries["embedding"], dimension)[
            :, :dimension
        ].astype(float)
        nodes = search_layers(
            self._navigable,
            self._layers,
            scale_to_float32(query_vectors, axis=1),
            beam_width,
        )
        # Sum in component order so that floating-point scores do not depend on the shard.
        scores = np.zeros(nodes.shape)
        for component in range(dimension):
            scores += (
                query_vectors[:, component, None] * self._vectors[nodes, component]
            )

        min_ids = self._ids[self._id_bounds[:-1][nodes]]
        top_indices = np.lexsort((min_ids, -scores, nodes == NO_NODE))[:, : k + 1]
        nodes, scores = (
            np.take_along_axis(array, top_indices, axis=1).ravel()
            for array in (nodes, scores)
        )
        id_counts = np.where(
            nodes == NO_NODE, 0, np.minimum(np.diff(self._id_bounds)[nodes], k + 1)
        )
        ids, scores = self._ids[ranges(self._id_bounds[nodes], id_counts)], np.repeat(
            scores, id_counts
        )
        query_ids = np.repeat(np.repeat(queries["vec_id"].to_numpy(), k + 1), id_counts)

        order = np.lexsort((ids, -scores, query_ids))
        order = order[ids[order] != query_ids[order]]
        offsets = get_run_offsets(query_ids[order])
        order = order[np.arange(len(order)) - offsets[get_parent_indices(offsets)] < k]
        return pa.table(
            [query_ids[order], ids[order], scores[order]], _SEARCH_RESULT_SCHEMA
        )
