"""Cluster exact and near-duplicate documents.

Identical texts are deduplicated, and Order MinHash sketches are computed for each distinct text.
Texts that share a sketch form an LSH bucket. Any two similar texts in the same bucket end up in
the same cluster, without enumerating all of the bucket's pairs:

1. Each text is aligned with two pivots from each of its buckets. This connects a group of near
   duplicates of any size with a few alignments per text.
2. Buckets that still contain multiple clusters, such as those caused by a widely shared passage,
   are searched exactly within tasks by :mod:`prefix_search`, which returns only new edges. A large
   bucket is split into blocks of bounded size. Blocks of its largest cluster are never compared
   with each other, so the cost is superlinear only for large groups of texts that overlap heavily
   but are not similar.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streetbook.llm.overlap.order_minhash import OrderMinHash, are_similar
from streetbook.llm.overlap.prefix_search import find_spanning_edges
from streetbook.llm.tables import working_space
from streetbook.llm.text.arrays import sizes_to_offsets, expand_groups, hash_integers
from streetbook.llm.text.batches import apply_arrow_udf, build_list_array, sanitize_text
from streetbook.llm.text.words import ALPHANUMERIC, TokenizedTexts
from streetbook.operators.graphs import connected_components
from streetbook.operators.relational import join_lookup_table, top_k_per_group
from streetbook.sources.scratch import materialize

SIMILARITY_THRESHOLD = 0.8
BLOCK_WORDS = 600_000


def cluster_near_duplicates(
    documents: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    minhash: OrderMinHash = OrderMinHash(),
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``class_id``, the smallest id in its near-duplicate cluster.

    Two texts are linked if they share a sketch and their word-level edit similarity
    (1 - edit distance / longer length) is at least ``threshold``. Clusters are the connected
    components of this graph. Words are runs of letters, digits and non-ASCII characters, with A-Z
    lower-cased, and are compared by hash.

    Null texts are treated as empty, and texts without words only match identical texts. Duplicate
    rows are preserved in the result. ``class_id`` is null only if every id in the cluster is null.
    Other columns are ignored, and empty input gives empty output. ``block_words`` limits the data
    held per task and does not affect the result.
    """
    with working_space(documents.sparkSession) as persist_result:
        labelled = _assign_cluster_labels(documents, threshold, minhash, block_words)
        cluster_ids = labelled.groupBy("label").agg(F.min("doc_id").alias("class_id"))
        return persist_result(
            join_lookup_table(labelled, cluster_ids, "label").select(
                "doc_id", "class_id"
            )
        )


def drop_near_duplicates(
    documents: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    minhash: OrderMinHash = OrderMinHash(),
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Keep the row with the smallest id in each cluster from :func:`cluster_near_duplicates`.

    All columns are preserved. Exactly one row is kept per cluster, even if several rows share that
    id or all ids are null.
    """
    with working_space(documents.sparkSession) as persist_result:
        labelled = _assign_cluster_labels(documents, threshold, minhash, block_words)
        order_by = [F.col("doc_id").asc_nulls_last(), "row_key"]
        canonical_keys = persist_result(
            top_k_per_group(labelled, ["label"], order_by, 1).select("row_key")
        )
    row = F.struct("*").alias("row")
    return _select_rows_by_key(
        documents.select(row, _row_key()), canonical_keys
    ).select("row.*")


def _assign_cluster_labels(
    documents: DataFrame, threshold: float, minhash: OrderMinHash, block_words: int
) -> DataFrame:
    """Return the ``doc_id``, ``row_key`` and cluster ``label`` of each row."""
    if not 0 < threshold <= 1:
        raise ValueError("similarity must be above 0 and at most 1")
    sketched = _compute_sketches(documents, minhash)
    texts = materialize(
        top_k_per_group(sketched, ["digest"], ["node"], 1).drop("doc_id", "rank")
    )
    members = _build_lsh_buckets(texts)

    candidates = texts.join(members.select("node").distinct(), "node")
    candidate_texts = _select_rows_by_key(
        documents.select("text", _row_key()), candidates
    )
    encoded = apply_arrow_udf(
        _encode_word_sequences, "words binary", sanitize_text("text")
    )
    sequences = materialize(
        candidate_texts.select("node", "sketches", encoded["words"].alias("words"))
    )

    pivot_edges = _verify_candidate_pairs(
        _generate_pivot_pairs(members, threshold), sequences, threshold
    )
    labels = connected_components(pivot_edges).select("node", "component")
    assignments = _plan_search_blocks(members, labels, block_words)
    remaining_edges = _find_remaining_edges(
        assignments, sequences, threshold, 2 * minhash.n_sketches
    )
    labels = connected_components(remaining_edges.union(labels))

    labelled_texts = _with_cluster_label(texts.select("digest", "node"), labels)
    labelled_rows = join_lookup_table(
        sketched.select("doc_id", "row_key", "digest"), labelled_texts, "digest"
    )
    return materialize(labelled_rows.select("doc_id", "row_key", "label"))


def _text_digest() -> Column:
    return F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).substr(1, 16)


def _row_key() -> Column:
    """Build a composite key from the text digest and ``doc_id``.

    The digest distinguishes rows that share an id, and the id avoids skew from duplicate texts.
    """
    doc_id = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    return F.concat(_text_digest(), doc_id.cast("binary")).alias("row_key")


def _select_rows_by_key(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row of ``df`` for each ``row_key`` in ``keys``."""
    return top_k_per_group(df.join(keys, "row_key"), ["row_key"], ["row_key"], 1)


def _compute_sketches(documents: DataFrame, minhash: OrderMinHash) -> DataFrame:
    def sketch_batch(texts: pa.StringArray) -> dict:
        words = TokenizedTexts(texts, ALPHANUMERIC)
        n_sketch_sets = (words.counts > 0) * (1 + (words.counts <= minhash.short_words))
        sizes = minhash.n_sketches * n_sketch_sets
        sketches = minhash.sketches(words).view(np.int64)[
            expand_groups(sizes[sizes > 0])
        ]
        return {
            "n_words": words.counts,
            "sketches": build_list_array(sizes_to_offsets(sizes), sketches),
        }

    sketched = apply_arrow_udf(
        sketch_batch, "n_words bigint, sketches array<bigint>", sanitize_text("text")
    )
    df = documents.select("doc_id", _row_key(), sketched.alias("sketched"))
    return materialize(
        df.select(
            "doc_id",
            "row_key",
            F.col("row_key").substr(1, 16).alias("digest"),
            F.monotonically_increasing_id().alias("node"),
            "sketched.*",
        )
    )


def _build_lsh_buckets(texts: DataFrame) -> DataFrame:
    """Return each ``node`` of each non-singleton ``bucket``, with the bucket's ``size`` and pivots.

    One pivot is the shortest text, which is closest to the content all members share. The other is
    sampled by hash, so it is likely to come from the largest group of duplicates.
    """
    members = texts.select("node", "n_words", F.explode("sketches").alias("bucket"))
    node_hash = F.shiftrightunsigned(F.xxhash64("node"), 32)
    buckets = members.groupBy("bucket").agg(
        F.count("*").alias("size"),
        F.min_by("node", F.shiftleft("n_words", 32) + node_hash).alias("shortest"),
        F.min("n_words").alias("shortest_words"),
        F.min_by("node", node_hash).alias("drawn"),
        F.min_by("n_words", node_hash).alias("drawn_words"),
    )
    return materialize(
        join_lookup_table(members, buckets.filter("size > 1"), "bucket", "inner")
    )


def _generate_pivot_pairs(members: DataFrame, threshold: float) -> DataFrame:
    def apply_length_filter(pivot: str) -> Column:
        lengths = "n_words", f"{pivot}_words"
        return F.when(
            F.least(*lengths) >= threshold * F.greatest(*lengths) - 1e-6, F.col(pivot)
        )

    pivots = F.array(apply_length_filter("shortest"), apply_length_filter("drawn"))
    return members.select(F.col("node").alias("a"), F.explode(pivots).alias("b"))


def _plan_search_blocks(
    members: DataFrame, labels: DataFrame, block_words: int
) -> DataFrame:
    """Assign nodes to search blocks in buckets that contain multiple clusters.

    Return each ``node`` with its ``label`` and block assignments (``places``). The first
    ``n_mixed`` of a bucket's ``n_blocks`` blocks hold every cluster except the largest.
    """
    members = _with_cluster_label(
        members.filter("size > 2").select("node", "n_words", "bucket"), labels
    )
    n_mixed = F.ceil((F.sum("n_words") - F.max("n_words")) / block_words)
    buckets = (
        members.groupBy("bucket", "label")
        .agg(F.sum("n_words").alias("n_words"))
        .groupBy("bucket")
        .agg(
            F.max(F.struct("n_words", "label"))["label"].alias("largest"),
            n_mixed.alias("n_mixed"),
            (n_mixed + F.ceil(F.max("n_words") / block_words)).alias("n_blocks"),
        )
        .filter("n_mixed > 0")
    )
    node_hash = F.xxhash64("node")
    block = F.when(
        F.col("label") != F.col("largest"), F.pmod(node_hash, "n_mixed")
    ).otherwise(
        F.col("n_mixed") + F.pmod(node_hash, F.col("n_blocks") - F.col("n_mixed"))
    )
    assignment = F.struct("bucket", block.alias("block"), "n_mixed", "n_blocks")
    return (
        join_lookup_table(members, buckets, "bucket", "inner")
        .groupBy("node")
        .agg(F.min("label").alias("label"), F.collect_list(assignment).alias("places"))
    )


def _find_remaining_edges(
    assignments: DataFrame, sequences: DataFrame, threshold: float, max_sketches: int
) -> DataFrame:
    """Find new edges by pairing each mixed block with every later block in its bucket."""
    partner_limit = F.when(
        F.col("block") < F.col("n_mixed"), F.col("n_blocks")
    ).otherwise(F.col("n_mixed"))
    partner_blocks = F.array_remove(
        F.sequence(F.lit(0), partner_limit - 1), F.col("block")
    )
    return (
        assignments.join(sequences, "node")
        .select("node", "label", "words", "sketches", F.inline("places"))
        .withColumn("met", F.explode(partner_blocks))
        .withColumns(
            {"first": F.least("block", "met"), "second": F.greatest("block", "met")}
        )
        .groupBy("bucket", "first", "second")
        .applyInArrow(
            lambda texts: _search_blocks(texts, threshold, max_sketches),
            "a bigint, b bigint",
        )
    )


def _search_blocks(texts: pa.Table, threshold: float, max_sketches: int) -> pa.Table:
    nodes, labels, blocks = (
        texts[name].to_numpy() for name in ("node", "label", "block")
    )
    sketch_lists = texts["sketches"].combine_chunks()
    sketch_indices = np.arange(max_sketches, dtype=np.int32)
    # Repeat a long text's sketches to the full width so all tasks pick the same bucket for a pair.
    sizes = sketch_lists.value_lengths().to_numpy()
    positions = sizes_to_offsets(sizes)[:-1, None] + sketch_indices % sizes[:, None]
    sketches = sketch_lists.flatten().to_numpy()[positions]
    bucket = texts["bucket"][0].as_py()
    node_hashes = (hash_integers(nodes) >> 48).astype(np.int32)
    # Compare within a mixed block only when it is paired with the largest cluster's first block.
    compare_within_block = texts["second"][0] == texts["n_mixed"][0]

    def should_compare(text_index: int, candidates: np.ndarray) -> np.ndarray:
        """Flag the pairs assigned to this task. Each hashes to one shared bucket and block pair."""
        priorities = (
            sketch_indices + node_hashes[text_index] + node_hashes[candidates, None]
        ) % len(sketch_indices)
        selected = (
            (sketches[candidates] == sketches[text_index]) * (priorities + 1)
        ).argmax(axis=1)
        return (sketches[text_index, selected] == bucket) & (
            compare_within_block | (blocks[candidates] != blocks[text_index])
        )

    edges = list(
        find_spanning_edges(
            list(_decode_word_sequences(texts["words"])),
            labels,
            should_compare,
            threshold,
        )
    )
    return pa.table(list(nodes[np.array(edges, int).reshape(-1, 2).T]), ["a", "b"])


def _verify_candidate_pairs(
    pairs: DataFrame, sequences: DataFrame, threshold: float
) -> DataFrame:
    """Return distinct pairs ``(a, b)`` found similar by banded alignment, excluding self-pairs."""
    pairs = pairs.filter(F.col("a") != F.col("b"))
    pairs = pairs.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()
    for side in ("a", "b"):
        words = sequences.select("node", "words").toDF(side, f"words_{side}")
        pairs = join_lookup_table(pairs, words, side, "inner")

    def align_pairs(left_batch: pa.BinaryArray, right_batch: pa.BinaryArray) -> dict:
        sequence_pairs = zip(
            _decode_word_sequences(left_batch), _decode_word_sequences(right_batch)
        )
        return {
            "similar": [
                are_similar(left, right, threshold) for left, right in sequence_pairs
            ]
        }

    is_similar = apply_arrow_udf(
        align_pairs, "similar boolean", F.col("words_a"), F.col("words_b")
    )["similar"]
    return pairs.filter(is_similar).select("a", "b")


def _with_cluster_label(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    labelled = nodes.join(labels, "node", "left")
    return labelled.withColumn("label", F.coalesce("component", "node")).drop(
        "component"
    )


def _encode_word_sequences(texts: pa.StringArray) -> dict:
    words = TokenizedTexts(texts, ALPHANUMERIC)
    sequences = np.split(words.hashes.astype(np.uint32), words.bounds[1:-1])
    return {"words": [sequence.tobytes() for sequence in sequences]}


def _decode_word_sequences(sequences: pa.BinaryArray) -> Iterator[np.ndarray]:
    return (np.frombuffer(sequence.as_py(), np.uint32) for sequence in sequences)
