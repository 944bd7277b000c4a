"""A Jaccard similarity self-join on word n-grams, using prefix filtering.

Sets are ordered rarest first, and two similar sets must share an n-gram in their short prefixes
(Xiao, Wang, Lin and Yu, 2008). Prefix postings are joined on n-gram, the candidate pairs are pruned
by length, positional and suffix filters, and each remaining pair is verified once.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_count,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)

from ledgermill.functions.columns import with_pushdown_barrier, integer_divide
from ledgermill.llm.arrays import slice_by_weight, flatten_lists, ranges
from ledgermill.llm.components import connected_components
from ledgermill.llm.frames import ROW_KEY, row_key, store
from ledgermill.llm.shingles import build_ordered_shingle_sets
from ledgermill.operators.keys import skew_safe_join, deduplicate_by_key

# The n-grams after a prefix n-gram are hashed into 256 buckets. These columns hold one bit per
# bucket, which is set if the bucket contains an odd number of n-grams.
_PARITY_COLUMNS = tuple(f"parity_{word}" for word in range(4))
_POSTING_COLUMNS = ("doc_id", "size", "position", *_PARITY_COLUMNS)
_NGRAM_BATCH_SIZE = 1 << 20


class JaccardJoin:
    """Match documents (``doc_id``, ``text``) whose Jaccard similarity is at least ``threshold``.

    Documents are compared as sets of ``n``-word shingles. Text is split on ASCII whitespace and
    ASCII letters are lowercased. A text of fewer than ``n`` words is one shingle. A null text or
    one without words has an empty set and never matches; nor does a row with a null id. Rows that
    share an id are treated as one document, which matches whatever any of those rows matches.

    Documents with identical sets form an equivalence class, represented in the join by its smallest
    id. Postings of a frequent n-gram are compared in ``tile`` by ``tile`` blocks to spread the work
    across tasks.
    """

    def __init__(
        self, docs_df: DataFrame, n: int = 5, threshold: float = 0.8, tile: int = 1024
    ) -> None:
        if n < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "n must be positive, and the threshold above 0 and at most 1."
            )
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        self._tile = tile
        self._sets = store(build_ordered_shingle_sets(docs_df, n, self._threshold))

        valid_df = self._sets.filter(col("doc_id").isNotNull() & (size("grams") > 0))
        all_grams_shared = size("grams") == col("size")
        keyed_df = valid_df.filter(all_grams_shared).select("*", *row_key("grams"))
        min_ids_df = keyed_df.groupBy(*ROW_KEY).agg(F.min("doc_id").alias("a"))
        members_df = skew_safe_join(
            keyed_df.select(*ROW_KEY, col("doc_id").alias("b")), min_ids_df, ROW_KEY
        )
        self._copies = members_df.filter(col("a") != col("b")).select("a", "b")
        deduplicated_df = deduplicate_by_key(keyed_df, ROW_KEY, "doc_id").drop(*ROW_KEY)
        self._representatives = store(
            deduplicated_df.union(valid_df.filter(~all_grams_shared))
        )
        self._postings = _build_prefix_postings(self._representatives, self._threshold)

    def copies(self) -> DataFrame:
        """Return each duplicate id ``b`` with the smallest id ``a`` that has the same set."""
        return self._copies

    def pairs(self) -> DataFrame:
        """Return all matching pairs of representatives (``a < b``) with their ``similarity``."""
        return self._verified(
            self._candidates(self._postings.withColumn("group", col("doc_id")))
        )

    def link_counts(self) -> DataFrame:
        """Return each row's ``doc_id`` and the number of other documents it matches, ``n_links``.

        Exact duplicates are counted by class size, without enumerating pairs. If an id has rows
        with different sets, the classes it represents are merged and it gets its maximum count.
        """
        self_pairs_df = self._representatives.select("doc_id", "doc_id").toDF("a", "b")
        members_df = store(self_pairs_df.union(self._copies).distinct())
        class_sizes_df = members_df.groupBy("a").count().toDF("b", "n")
        reversed_pair = struct(col("b").alias("a"), col("a").alias("b"))
        symmetric_pairs_df = self.pairs().select(
            inline(array(struct("a", "b"), reversed_pair))
        )
        grouped_matches = skew_safe_join(
            symmetric_pairs_df.union(self_pairs_df).distinct(), class_sizes_df, ["b"]
        ).groupBy("a")
        counts_df = skew_safe_join(
            members_df, grouped_matches.agg((F.sum("n") - 1).alias("n")), ["a"]
        )
        counts_df = counts_df.groupBy("b").max("n").toDF("doc_id", "n_links")
        result_df = skew_safe_join(
            self._sets.select("doc_id"), counts_df, ["doc_id"], "left"
        )
        return result_df.fillna(0, "n_links")

    def groups(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and smallest connected id, ``component_id``.

        A large near-duplicate cluster has too many pairs to enumerate. Each posting is therefore
        first compared only with its n-gram's leader, which connects such clusters in linear time.
        All candidate pairs that span different components are then verified, so no edge is missed.
        """
        leader_pairs_df = store(self._candidates_with_leaders())
        initial_components_df = store(
            connected_components(self._verified(leader_pairs_df))
        )
        postings_df = self._postings.join(
            initial_components_df.toDF("doc_id", "group"), "doc_id", "left"
        )
        postings_df = store(
            postings_df.withColumn("group", coalesce("group", "doc_id"))
        )
        cross_edges_df = self._verified(
            self._candidates(postings_df).join(leader_pairs_df, ["a", "b"], "left_anti")
        )
        components_df = connected_components(
            self._copies.union(initial_components_df).union(
                cross_edges_df.select("a", "b")
            )
        )
        sizes_df = self._sets.select("doc_id", col("size").alias("n_shingles"))
        result_df = skew_safe_join(
            sizes_df, components_df.toDF("doc_id", "component_id"), ["doc_id"], "left"
        )
        return result_df.withColumn("component_id", coalesce("component_id", "doc_id"))

    def _candidates_with_leaders(self) -> DataFrame:
        """Return candidate pairs between each posting and its n-gram's leader.

        The leader has the n-gram at the earliest position, so it has the fewest rarer n-grams and
        is the most typical document.
        """
        posting_by_position = struct(
            "position", *(name for name in _POSTING_COLUMNS if name != "position")
        )
        leaders_df = self._postings.groupBy("gram").agg(
            F.min(posting_by_position).alias("x")
        )
        postings_df = self._postings.select(
            "gram", struct(*_POSTING_COLUMNS).alias("y")
        )
        return self._filtered(skew_safe_join(postings_df, leaders_df, ["gram"]))

    def _candidates(self, postings_df: DataFrame) -> DataFrame:
        """Return cross-group candidate pairs. An n-gram's largest group is never self-joined."""
        group_counts_df = postings_df.groupBy("gram", "group").count()
        gram_stats_df = group_counts_df.groupBy("gram").agg(
            F.max(struct("count", "group")).alias("main"), F.sum("count").alias("n_all")
        )
        n_others = col("n_all") - col("main.count")
        gram_stats_df = gram_stats_df.filter(n_others > 0).select(
            "gram",
            col("main.group").alias("main"),
            (integer_divide(n_others, self._tile) + 1).alias("rows"),
            (integer_divide("n_all", self._tile) + 1).alias("columns"),
        )
        multi_group_df = store(skew_safe_join(postings_df, gram_stats_df, ["gram"]))

        def assign_tiles(
            df: DataFrame, struct_name: str, salt_col: str, replica_col: str
        ) -> DataFrame:
            return df.select(
                "gram",
                pmod(xxhash64("doc_id"), col(salt_col)).alias(salt_col),
                explode(sequence(lit(0).cast("bigint"), col(replica_col) - 1)).alias(
                    replica_col
                ),
                struct(*_POSTING_COLUMNS, "group", "main").alias(struct_name),
            )

        other_groups_df = assign_tiles(
            multi_group_df.filter(col("group") != col("main")), "x", "rows", "columns"
        )
        joined_df = other_groups_df.join(
            assign_tiles(multi_group_df, "y", "columns", "rows"),
            ["gram", "rows", "columns"],
        )
        is_canonical_order = (col("y.group") == col("y.main")) | (
            col("x.group") < col("y.group")
        )
        return self._filtered(joined_df.filter(is_canonical_order))

    def _filtered(self, joined_df: DataFrame) -> DataFrame:
        """Return the distinct id pairs whose postings ``x`` and ``y`` pass all three filters.

        The bounds hold at the first n-gram that two sets share, where all earlier ones differ.
        """
        x, y = col("x"), col("y")
        numerator, denominator = self._threshold.as_integer_ratio()

        def can_meet_threshold(min_suffix_distance: Column) -> Column:
            min_distance = x.position + y.position + min_suffix_distance
            return min_distance * (denominator + numerator) <= (x.size + y.size) * (
                denominator - numerator
            )

        length_filter = (
            least(x.size, y.size) * denominator >= greatest(x.size, y.size) * numerator
        )
        positional_filter = can_meet_threshold(
            F.abs((x.size - x.position) - (y.size - y.position))
        )
        suffix_filter = can_meet_threshold(
            sum(bit_count(x[name].bitwiseXOR(y[name])) for name in _PARITY_COLUMNS)
        )
        filtered_df = joined_df.filter(
            (x.doc_id != y.doc_id) & length_filter & positional_filter & suffix_filter
        )
        ids = x.doc_id, y.doc_id
        return filtered_df.select(
            least(*ids).alias("a"), greatest(*ids).alias("b")
        ).distinct()

    def _verified(self, pairs_df: DataFrame) -> DataFrame:
        for side in "ba":
            sets_df = self._representatives.toDF(side, f"{side}_size", f"{side}_grams")
            pairs_df = pairs_df.join(sets_df, side)
        intersection_size = with_pushdown_barrier(
            size(array_intersect("a_grams", "b_grams")).cast("bigint")
        )
        pairs_df = pairs_df.withColumn("overlap", intersection_size)
        overlap = col("overlap")
        union_size = col("a_size") + col("b_size") - overlap
        numerator, denominator = self._threshold.as_integer_ratio()
        matches_df = pairs_df.filter(overlap * denominator >= union_size * numerator)
        return matches_df.select("a", "b", (overlap / union_size).alias("similarity"))


def drop_near_duplicates(
    docs_df: DataFrame, n: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each ``JaccardJoin`` component.

    Among rows that share an id, the one whose text sorts first is kept. Null ids are dropped.
    """
    components_df = JaccardJoin(docs_df, n, threshold).groups()
    duplicate_ids_df = store(
        components_df.filter(col("doc_id") != col("component_id")).select("doc_id")
    )
    struct_df = docs_df.filter(col("doc_id").isNotNull()).select(
        "doc_id", struct("*").alias("row")
    )
    canonical_df = struct_df.join(duplicate_ids_df, "doc_id", "left_anti")
    return deduplicate_by_key(
        canonical_df, ["doc_id"], col("row.text").asc_nulls_last()
    ).select("row.*")


def _build_prefix_postings(sets_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Build one posting per shared n-gram in each prefix, with the fields the filters need."""

    def generate_postings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in slice_by_weight(
                batch["size"].to_numpy(), _NGRAM_BATCH_SIZE
            ):
                yield _postings(batch[batch_slice], threshold)

    return store(
        sets_df.mapInArrow(
            generate_postings,
            ", ".join(f"{name} bigint" for name in ("gram", *_POSTING_COLUMNS)),
        )
    )


def _postings(batch: pa.RecordBatch, threshold: Fraction) -> pa.RecordBatch:
    grams, offsets = flatten_lists(batch["grams"])
    sizes = batch["size"].to_numpy()
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    prefix_lengths = np.diff(offsets) - min_overlap + 1
    gram_indices = ranges(offsets[:-1], prefix_lengths)
    row_indices = np.repeat(np.arange(len(batch)), prefix_lengths)
    last_indices = offsets[row_indices + 1] - 1
    position = sizes[row_indices] - 1 - (last_indices - gram_indices)
    columns = [
        grams[gram_indices],
        batch["doc_id"].take(row_indices),
        sizes[row_indices],
        position,
    ]
    for word in range(len(_PARITY_COLUMNS)):
        bits = ((grams >> 6) % len(_PARITY_COLUMNS) == word).astype(np.int64) << (
            grams & 63
        )
        cumulative_xor = np.bitwise_xor.accumulate(bits)
        columns.append(cumulative_xor[gram_indices] ^ cumulative_xor[last_indices])
    return pa.record_batch(columns, ["gram", *_POSTING_COLUMNS])
