"""Cluster near-duplicate documents by the weighted Jaccard similarity of their word shingles.

Two documents share an edge if their BagMinHash signatures match in an LSH band and the exact similarity
of their shingle multisets meets the threshold. Each connected component is a near-duplicate class. The
edges of a large group are never fully materialized:

1. Documents with identical multisets are collapsed into one node.
2. Each member of a bucket is verified against the bucket's pivot (smallest node), which connects most groups.
3. A bucket that still spans several classes is split into tiles of bounded size. Signatures prefilter the
   members that could connect two classes, one task verifies a tile's candidates pairwise, and only edges
   that merge classes are emitted. Buckets are never truncated, and their pairs are never exploded into rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spreadlake.llm.arrays import GOLDEN_GAMMA, binary_array, flatten_bytes, mix64
from spreadlake.llm.bag_minhash import compute_signatures
from spreadlake.llm.bags import jaccard_matrix, shingle_bags, weighted_jaccard
from spreadlake.llm.corpus import (
    ROW_KEY,
    row_key,
    settle,
    normalized_text,
    with_arrow_columns,
)
from spreadlake.operators.graphs import connected_components
from spreadlake.operators.lookup import salted_join, with_group_aggregates

# Skip verification when signature agreement is more than this many standard deviations below the threshold.
_SCREEN_DEVIATIONS = 5
# A text counts as one extra tile member per this many bytes, which also bounds a tile's size in bytes.
_BYTES_PER_PLACE = 8192
_TILE_KEY = ["bucket", "tile_row", "tile_column"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate detection settings. With the defaults, the LSH false negative rate is 1 in 20,000
    at a similarity of exactly 0.8, and 1 in 100 million at 0.88."""

    shingle_words: int = 5
    threshold: float = 0.8
    n_bands: int = 25
    band_slots: int = 5
    tile_size: int = 512

    @property
    def n_slots(self) -> int:
        return self.n_bands * self.band_slots

    @property
    def min_equal_slots(self) -> float:
        expected = self.threshold * self.n_slots
        return expected - _SCREEN_DEVIATIONS * (expected * (1 - self.threshold)) ** 0.5


def _compute_sketches(similarity: SimilarityConfig, texts: pa.Array) -> dict:
    """Compute a 128-bit fingerprint and a BagMinHash signature of each text's shingle multiset."""
    bags = shingle_bags(texts, similarity.shingle_words)
    fingerprints = np.zeros((2, len(texts)), np.uint64)
    hashes = bags.elements
    for half in fingerprints:
        hashes = mix64(hashes + bags.weights.astype(np.uint64) * GOLDEN_GAMMA)
        np.add.at(half, bags.owners, hashes)
    offsets = np.arange(len(texts) + 1)
    return {
        "bag": binary_array(fingerprints.T.tobytes(), 16 * offsets),
        "signature": binary_array(
            compute_signatures(bags, similarity.n_slots).tobytes(),
            2 * similarity.n_slots * offsets,
        ),
    }


def _find_shared_buckets(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return `node`, `band`, `bucket` and the bucket's `pivot` for LSH buckets with more than one member."""
    band_bytes = 2 * similarity.band_slots
    keys = (
        F.xxhash64(F.lit(n), F.substring("signature", n * band_bytes + 1, band_bytes))
        for n in range(similarity.n_bands)
    )
    banded = nodes.select("node", F.posexplode(F.array(*keys)).alias("band", "bucket"))
    members = with_group_aggregates(
        banded, "bucket", "node", pivot=F.min("node"), size=F.count("*")
    )
    return members.filter("size > 1").drop("size")


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the `source`, `target` pairs whose exact weighted Jaccard similarity meets the threshold."""

    def compute_jaccard(_: pa.Array, left: pa.Array, right: pa.Array) -> dict:
        return {
            "overlap": weighted_jaccard(
                *(
                    shingle_bags(side, similarity.shingle_words)
                    for side in (left, right)
                )
            )
        }

    with_target = salted_join(
        pairs, texts.toDF("target", "target_text"), "target", "source"
    )
    with_texts = with_target.join(texts.toDF("source", "source_text"), "source")
    source = F.col("source_text")
    target = F.col("target_text")
    longer_text = F.when(
        F.octet_length(source) > F.octet_length(target), source
    ).otherwise(target)
    scored = with_arrow_columns(
        with_texts, compute_jaccard, "overlap double", longer_text, source, target
    )
    return settle(
        scored.filter(F.col("overlap") >= similarity.threshold).select(
            "source", "target"
        )
    )


def _build_tiles(members: DataFrame, tile_size: int) -> DataFrame:
    """Split multi-class buckets into tiles that pair `outsiders` (nodes not in the largest class) with `others`.

    Each outsider is paired with each member of its bucket in exactly one tile.
    """
    buckets = (
        members.groupBy("bucket", "component")
        .agg(F.sum("n_places").alias("n_places"))
        .groupBy("bucket")
        .agg(
            F.max_by("component", F.struct("n_places", "component")).alias("largest"),
            F.ceil(F.sum("n_places") / tile_size).alias("n_columns"),
            F.ceil((F.sum("n_places") - F.max("n_places")) / tile_size).alias("n_rows"),
        )
    )
    is_outsider = F.col("component") != F.col("largest")

    def assign_tiles(
        n_partitions_col: str, n_replicas_col: str, as_outsider: bool
    ) -> Column:
        partition = F.pmod(F.xxhash64("node"), n_partitions_col)
        return F.transform(
            F.sequence(F.lit(0), F.col(n_replicas_col) - 1),
            lambda replica: F.struct(
                (partition if as_outsider else replica).alias("tile_row"),
                (replica if as_outsider else partition).alias("tile_column"),
                F.lit(as_outsider).alias("as_outsider"),
            ),
        )

    column_tiles = assign_tiles("n_columns", "n_rows", False)
    all_tiles = F.when(
        is_outsider, F.concat(column_tiles, assign_tiles("n_rows", "n_columns", True))
    ).otherwise(column_tiles)
    member = F.struct(
        "node", "component", is_outsider.alias("is_outsider"), "signature"
    )
    return (
        salted_join(members, buckets.filter("n_rows > 0"), "bucket", "node")
        .select("bucket", "band", member.alias("member"), F.inline(all_tiles))
        .groupBy(*_TILE_KEY, "band")
        .agg(
            F.collect_list(F.when(F.col("as_outsider"), F.col("member"))).alias(
                "outsiders"
            ),
            F.collect_list(F.when(~F.col("as_outsider"), F.col("member"))).alias(
                "others"
            ),
        )
    )


def _screen_candidates(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield tile members with a similar signature in another class, counting a pair only in its first shared band."""

    def unpack_members(member_lists: pa.Array) -> Iterator[list[np.ndarray]]:
        *columns, signature = member_lists.flatten().flatten()
        slots = np.frombuffer(flatten_bytes(signature)[0], np.uint16)
        slots = slots.reshape(-1, similarity.n_bands, similarity.band_slots)
        columns = [
            *(column.to_numpy(zero_copy_only=False) for column in columns),
            slots,
        ]
        bounds = (
            member_lists.offsets.to_numpy() - member_lists.offsets[0].as_py()
        ).tolist()
        return (
            [column[start:end] for column in columns]
            for start, end in zip(bounds, bounds[1:])
        )

    for batch in batches:
        candidates = [np.zeros((4, 0), np.int64)]
        tiles = zip(
            batch["band"].to_pylist(),
            unpack_members(batch["outsiders"]),
            unpack_members(batch["others"]),
        )
        for tile_idx, (band, left, right) in enumerate(tiles):
            (nodes, classes, _, slots), (
                other_nodes,
                other_classes,
                is_outsider,
                other_slots,
            ) = (left, right)
            is_candidate = (classes[:, None] != other_classes) & (
                ~is_outsider | (nodes[:, None] > other_nodes)
            )
            by_slot, other_by_slot = (
                np.ascontiguousarray(np.moveaxis(side, 0, -1))
                for side in (slots, other_slots)
            )
            n_equal = (by_slot[..., None] == other_by_slot[:, :, None]).sum(
                axis=1, dtype=np.uint8
            )
            is_candidate &= (
                n_equal.sum(axis=0, dtype=np.int16) >= similarity.min_equal_slots
            )
            is_candidate &= (n_equal[:band] < similarity.band_slots).all(axis=0)
            for side, members in enumerate((right, left)):
                candidates.append(
                    np.stack(np.broadcast_arrays(tile_idx, side, *members[:2]))[
                        :, is_candidate.any(axis=side)
                    ]
                )
        tile_indices, sides, nodes, classes = np.concatenate(candidates, axis=1)
        tile_keys = {name: batch[name].take(tile_indices) for name in _TILE_KEY}
        yield pa.record_batch(
            tile_keys | {"is_left": sides == 1, "node": nodes, "component": classes}
        )


def _find_spanning_edges(similarity: SimilarityConfig, tile: pa.Table) -> pa.Table:
    """Return a spanning forest of the classes connected by a tile's verified pairs, using union-find."""
    is_left = tile["is_left"].to_numpy()
    classes, class_idx = np.unique(tile["component"].to_numpy(), return_inverse=True)
    bags = shingle_bags(tile["text"].combine_chunks(), similarity.shingle_words)
    left, right = np.nonzero(jaccard_matrix(bags, is_left) >= similarity.threshold)
    left = class_idx[is_left][left]
    right = class_idx[~is_left][right]
    roots = np.arange(len(classes))
    while (needs_union := roots[left] != roots[right]).any():
        left = left[needs_union]
        right = right[needs_union]
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    is_merged = roots != np.arange(len(classes))
    return pa.table({"source": classes[is_merged], "target": classes[roots[is_merged]]})


def _find_cross_class_edges(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges that merge classes with a near-duplicate pair in a shared bucket."""
    schema = "bucket long, tile_row long, tile_column long, is_left boolean, node long, component long"
    candidates = _build_tiles(members, similarity.tile_size).mapInArrow(
        partial(_screen_candidates, similarity), schema
    )
    tiles = candidates.join(texts, "node").groupBy(*_TILE_KEY)
    return settle(
        tiles.applyInArrow(
            lambda tile: _find_spanning_edges(similarity, tile),
            "source long, target long",
        ).distinct()
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    return df.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def _assign_classes(documents: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's key, `doc_id`, `class_id`, `class_size` and `is_first`, which flags the class representative."""
    keyed = documents.select(
        *row_key(), F.col("doc_id").cast("long"), normalized_text().alias("text")
    )
    sketched = with_arrow_columns(
        keyed,
        partial(_compute_sketches, similarity),
        "bag binary, signature binary",
        F.col("text"),
    )
    sketches = settle(
        sketched.withColumn(
            "n_places", 1 + F.floor(F.octet_length("text") / _BYTES_PER_PLACE)
        ).drop("text")
    )
    sort_key = F.struct(F.isnull("doc_id").alias("is_nameless"), *ROW_KEY)
    nodes = sketches.groupBy("bag").agg(
        F.min(sort_key).alias("own_first"),
        F.count("*").alias("n_copies"),
        F.max("n_places").alias("n_places"),
        F.min("signature").alias("signature"),
    )
    nodes = settle(nodes.withColumn("node", F.monotonically_increasing_id()))

    members = settle(_find_shared_buckets(nodes, similarity))
    candidate_keys = nodes.join(members.select("node").distinct(), "node").select(
        "node", "own_first.*"
    )
    texts = settle(
        keyed.join(candidate_keys.hint("shuffle_hash"), ROW_KEY)
        .select("node", "text")
        .dropDuplicates(["node"])
    )

    members = members.filter(F.col("node") != F.col("pivot"))
    pivot_pairs = members.select(
        F.col("node").alias("source"), F.col("pivot").alias("target")
    ).distinct()
    components = connected_components(_verify_pairs(pivot_pairs, texts, similarity))

    with_signatures = members.join(
        nodes.select("node", "n_places", "signature"), "node"
    )
    cross_class_edges = _find_cross_class_edges(
        settle(_with_component(with_signatures, components)), texts, similarity
    )
    if not cross_class_edges.isEmpty():
        components = connected_components(
            components.toDF("source", "target").unionByName(cross_class_edges)
        )

    clustered = settle(_with_component(nodes.drop("signature"), components))
    clustered = with_group_aggregates(
        clustered,
        "component",
        "node",
        first=F.min("own_first"),
        class_size=F.sum("n_copies"),
    )
    fingerprints = sketches.select(*ROW_KEY, "doc_id", "bag")
    return salted_join(
        fingerprints, clustered.select("bag", "first", "class_size"), "bag", "row_id"
    ).select(
        *ROW_KEY,
        "doc_id",
        F.when(~F.col("first.is_nameless"), F.col("first.row_id")).alias("class_id"),
        "class_size",
        (sort_key == F.col("first")).alias("is_first"),
    )


def near_duplicate_classes(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `class_id` (the smallest id in its class) and `class_size` (a row count).

    Words are split on ASCII whitespace and compared case-insensitively. A text shorter than one shingle
    matches only texts with the same words, so null, empty and blank texts form one class. Duplicate rows
    each count as a member. `class_id` is null if every member has a null id.
    """
    return _assign_classes(documents, similarity).select(
        "doc_id", "class_id", "class_size"
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each class, preserving all columns.

    Ties between different texts with the same id are broken by text hash. Duplicate rows are reduced to one.
    """
    representatives = settle(
        _assign_classes(documents, similarity)
        .filter("is_first")
        .select(*ROW_KEY)
        .distinct()
    )
    matched = documents.select(*row_key(), F.struct("*").alias("row")).join(
        representatives.hint("shuffle_hash"), ROW_KEY
    )
    row_number = F.row_number().over(Window.partitionBy(*ROW_KEY).orderBy(*ROW_KEY))
    return (
        matched.withColumn("copy_number", row_number)
        .filter("copy_number = 1")
        .select("row.*")
    )
