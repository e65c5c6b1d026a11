"""Near-duplicate document detection using SimHash (Charikar, 2002) and multi-index hashing."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    col,
    count,
    expr,
    struct,
    when,
    xxhash64,
)

from hoopcast.llm.arrays import iter_text_chunks
from hoopcast.llm.bloom import BloomFilter
from hoopcast.llm.components import label_connected_components
from hoopcast.llm.hamming import BITS, Segment, hamming_ball_masks, covering_segments
from hoopcast.llm.staging import with_join_hint
from hoopcast.session import ScratchScope, materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
MAX_BUCKET_SIZE = 128

_SHINGLES_PER_BATCH = 65_535
_MAX_BROADCAST_BUCKETS = 1_000_000


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the signed 64-bit SimHash of UTF-8 text: the bits that are set in over half of its shingle hashes.

    Words are split on ASCII whitespace and A-Z is lowercased. A text shorter than a shingle forms a single shingle,
    and a text with no words has fingerprint zero. The hash is XXH64 with seed 42, matching Spark's `xxhash64`.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    digests = map(xxhash.xxh64_digest, shingles, repeat(42))
    bit_counts = np.zeros(BITS, np.int64)
    n_shingles = 0
    while packed := b"".join(islice(digests, _SHINGLES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(packed, np.uint8)).reshape(-1, BITS)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )


def fingerprint_column(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Apply `fingerprint` to a text column, treating nulls as empty strings."""

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        encoded = (
            text
            for chunk in iter_text_chunks(texts)
            for text in chunk.cast(pa.large_binary()).to_pylist()
        )
        return pa.array(
            [fingerprint(text, shingle_words) for text in encoded], pa.int64()
        )

    return arrow_udf(compute_fingerprints, "long")(text)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for each row of `docs(doc_id, text)`.

    Fingerprints within Hamming distance `max_distance` are connected, and `component_id` is the smallest `doc_id` in
    the connected component. Null and empty texts have fingerprint zero and are matched like any other. Long texts are
    not truncated. Duplicate rows are all returned, and sharing an ID does not by itself connect two rows.
    Null IDs are skipped when taking the minimum; a group with only null IDs has a null `component_id`. Other columns
    are ignored, and an empty input gives an empty result.
    """
    hashed = docs.select(
        "doc_id", fingerprint_column(col("text"), shingle_words).alias("fingerprint")
    )
    return _with_components(materialize(hashed), "doc_id", max_distance).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group found by `find_near_duplicate_groups`.

    The row with the smallest `doc_id` is kept, nulls last. Ties are broken by the smaller hash of the whole row.

    A Bloom filter holds the IDs of the rows to drop. Only rows that match it are shuffled for an exact lookup.
    """
    row_hash = xxhash64(struct("*").cast("string"))
    key = struct(
        docs["doc_id"].isNull().alias("unnamed"),
        docs["doc_id"],
        row_hash.alias("content"),
    )
    with ScratchScope(docs.sparkSession) as scope:
        hashed = docs.select(
            key.alias("key"),
            fingerprint_column(docs["text"], shingle_words).alias("fingerprint"),
        )
        grouped = _with_components(materialize(hashed), "key", max_distance)
        key_counts = materialize(
            grouped.groupBy("key", expr("key = component_id AS stays")).count()
        )
        duplicate_ids = key_counts.filter("NOT stays OR count > 1").select(
            xxhash64("key.doc_id").alias("key")
        )
        might_contain = BloomFilter.of(
            duplicate_ids, duplicate_ids.count()
        ).as_function(docs.sparkSession)
        canonical_keys = scope.keep(
            key_counts.filter(col("stays") & might_contain(xxhash64("key.doc_id")))
        )

    is_candidate = might_contain(xxhash64("doc_id"))
    candidates = docs.filter(is_candidate).select(
        key.alias("key"), struct("*").alias("row")
    )
    deduplicated = candidates.join(
        canonical_keys.filter("count = 1"), "key", "left_semi"
    )
    repeated_keys = canonical_keys.filter("count > 1")
    if not repeated_keys.isEmpty():
        deduplicated = deduplicated.union(
            candidates.join(repeated_keys, "key", "left_semi").dropDuplicates(["key"])
        )
    return docs.filter(~is_candidate).union(deduplicated.select("row.*"))


def build_fingerprint_edges(
    nodes: DataFrame,
    max_distance: int = MAX_DISTANCE,
    n_segments: int = 2,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Build edges `(node, other)` that give the same connected components as all pairs within `max_distance`.

    `node` holds distinct fingerprints. Each is indexed by its segments and probes the Hamming ball around them, and
    candidate pairs are verified on all 64 bits. Near-duplicates create hot buckets, whose pair counts would grow
    quadratically. Fingerprints that belong to or probe a bucket with more than `max_bucket_size` entries are therefore
    connected by `_build_midpoint_edges`, which is exact and linear.
    """
    segments = covering_segments(max_distance, n_segments)
    index = _build_probe_buckets(
        nodes, [segment._replace(radius=0) for segment in segments]
    ).withColumnRenamed("node", "other")
    probes = _build_probe_buckets(nodes, segments)
    hot_buckets = materialize(
        index.groupBy("bucket").count().filter(col("count") > max_bucket_size)
    )

    hot_buckets = with_join_hint(hot_buckets, _MAX_BROADCAST_BUCKETS)
    pairs = probes.join(hot_buckets, "bucket", "left_anti").join(
        index.join(hot_buckets, "bucket", "left_anti"), "bucket"
    )
    edges = pairs.filter(
        expr("bit_count(node ^ other)").between(1, max_distance)
    ).select("node", "other")
    if hot_buckets.isEmpty():
        return edges
    hot_nodes = materialize(
        probes.join(hot_buckets, "bucket", "left_semi").select("node").distinct()
    )
    return edges.union(_build_midpoint_edges(hot_nodes, max_distance))


def _with_components(hashed: DataFrame, id_column: str, max_distance: int) -> DataFrame:
    """Add `component_id`, the smallest `id_column` value in each component. Identical fingerprints share one node."""
    with ScratchScope(hashed.sparkSession) as scope:
        nodes = materialize(
            hashed.groupBy(col("fingerprint").alias("node")).agg(
                F.min(id_column).alias("first_id")
            )
        )
        labelled = nodes.join(
            label_connected_components(
                nodes, build_fingerprint_edges(nodes, max_distance)
            ),
            "node",
            "left",
        )
        labels = scope.keep(
            labelled.selectExpr(
                "node AS fingerprint", "nvl(component_id, first_id) AS component_id"
            )
        )
    return hashed.join(labels, "fingerprint")


def _build_probe_buckets(nodes: DataFrame, segments: list[Segment]) -> DataFrame:
    """Return the buckets within each segment's radius. Of two different values, only the larger probes the other."""
    probe_structs = ", ".join(
        f"named_struct('shift', {segment.shift}, 'mask', {segment.mask}L, 'flip', {flip}L)"
        for segment in segments
        for flip in hamming_ball_masks(segment.width, segment.radius)
    )
    segment_value = expr("shiftrightunsigned(node, shift) & mask")
    probe = segment_value.bitwiseXOR(col("flip"))
    exploded = nodes.select("node", expr(f"inline(array({probe_structs}))"))
    return exploded.filter(probe <= segment_value).select(
        "node", (probe * BITS + col("shift")).alias("bucket")
    )


def _build_midpoint_edges(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Connect fingerprints within `max_distance` through the anchor node of a Hamming midpoint that they share."""
    anchor_radius = max_distance // 2
    probe_radius = (max_distance + 1) // 2
    flips = ", ".join(
        f"{flip}L"
        for flip in np.array(hamming_ball_masks(BITS, probe_radius), np.uint64).view(
            np.int64
        )
    )
    points = nodes.select("node", expr(f"explode(array({flips})) AS flip")).withColumn(
        "point", expr("node ^ flip")
    )
    anchor = F.min(when(bit_count("flip") <= anchor_radius, col("node")))
    anchors = (
        points.groupBy("point")
        .agg(anchor.alias("other"), count("*").alias("n_nodes"))
        .filter("n_nodes > 1")
    )
    # Force a sort-merge join: Spark estimates the anchors' size from the much smaller input and might broadcast them.
    return (
        points.join(anchors.hint("merge"), "point")
        .filter("node != other")
        .select("node", "other")
    )
