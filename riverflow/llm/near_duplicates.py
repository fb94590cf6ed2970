"""Near-duplicate document detection using MinHash LSH with sequential Bayesian verification.

1. Documents with the same shingle set are collapsed into one *node*, so exact duplicates are never compared.
2. Nodes whose signatures match in a band share an LSH *bucket* and become candidate pairs.
3. Candidates are grouped into *tiles* (pairs of blocks) of bounded size. Within a tile, signatures are compared batch
   by batch, unlikely pairs are pruned, and the rest are verified by exact Jaccard similarity. Only edges that merge
   two components are emitted.

Tiling runs in two passes. The first assigns each candidate to one tile with its most likely matches, which connects
even a huge cluster of near-duplicates at linear cost. The second compares all unconnected pairs in buckets that
still span several components. This covers every candidate without materialising pairs as rows.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riverflow.llm.arrays import to_byte_buffer, iter_text_slices
from riverflow.llm.columns import ROW_KEY, AliasedFrame, row_key
from riverflow.llm.components import connected_components
from riverflow.llm.minhash import (
    BAND_HASHES,
    Similarity,
    merge_verified_pairs,
    prune_candidates,
    compute_band_matches,
)
from riverflow.operators.relational import salted_join
from riverflow.runtime import materialise, repartition_by_keys

BLOCK_NODES = 256
BLOCK_BYTES = 4 << 20
# Maximum hubs added to a block in the first pass to connect it to related blocks. The second pass covers the rest.
_MAX_HUBS_PER_TILE = 16
_BITMAP_WORDS = 1 << 19


def find_near_duplicates(
    docs: DataFrame,
    config: Similarity = Similarity(),
    *,
    block_nodes: int = BLOCK_NODES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the minimum id in the connected component) and ``kept`` (true for that id).

    Texts are tokenised on ASCII whitespace, with A-Z lowercased. A block holds about ``block_nodes`` texts or
    ``BLOCK_BYTES``, and a task holds two blocks at a time; block size does not affect the result.

    A null or empty text has no shingles, matches nothing and is kept. Null ids rank last, so ``component_id`` is null
    only if the component has no other id. Rows that share an id are evaluated by their own text; if several tie for a
    component's minimum id, the text hash breaks the tie. Rows with the same id and text get the same result.
    """
    aliased = AliasedFrame(docs)
    keyed = aliased.rows.withColumns(row_key(aliased[id_column], aliased[text_column]))
    decisions = _compute_dedup_decisions(
        keyed, aliased[id_column], aliased[text_column], config, block_nodes
    )
    joined = salted_join(keyed, decisions, ROW_KEY)
    return aliased.restore(
        joined, **{name: F.col(name) for name in ("n_shingles", "component_id", "kept")}
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: Similarity = Similarity(),
    *,
    block_nodes: int = BLOCK_NODES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` keeps, unchanged and deduplicated by id and text."""
    aliased = AliasedFrame(docs)
    keyed = aliased.rows.withColumns(row_key(aliased[id_column], aliased[text_column]))
    decisions = _compute_dedup_decisions(
        keyed, aliased[id_column], aliased[text_column], config, block_nodes
    )
    return aliased.restore(
        keyed.dropDuplicates(ROW_KEY).join(
            decisions.filter("kept").select(ROW_KEY), ROW_KEY
        )
    )


def _compute_dedup_decisions(
    keyed: DataFrame, doc_id: Column, text: Column, config: Similarity, block_nodes: int
) -> DataFrame:
    """Compute ``n_shingles``, ``component_id`` and ``kept`` for each distinct row key."""

    @F.arrow_udf("struct<n_shingles: long, fingerprint: binary, signature: binary>")
    def sketch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [config.sketch(chunk) for chunk in iter_text_slices(texts)]
        )

    texts = keyed.select(
        *ROW_KEY, doc_id.alias("doc"), text.cast("string").alias("text")
    )
    rank = F.struct(F.isnull("doc").alias("unnamed"), "doc", "text_hash")
    load = F.greatest(F.octet_length("text") / BLOCK_BYTES, F.lit(1 / block_nodes))
    sketches = texts.select(
        *ROW_KEY, rank.alias("rank"), load.alias("load"), sketch("text").alias("sketch")
    )
    sketches = materialise(
        sketches.select(*ROW_KEY, "rank", "load", "sketch.*"), "sketches"
    )

    first = F.min(F.struct("rank", *ROW_KEY, "load", "signature")).alias("first")
    nodes = (
        sketches.filter(F.col("n_shingles") > 0)
        .groupBy("fingerprint")
        .agg(first)
        .select("fingerprint", "first.*")
    )
    nodes = materialise(
        nodes.withColumn("node", F.monotonically_increasing_id()), "nodes"
    )

    labelled = _add_component_labels(
        nodes.select("node", "fingerprint", "rank"),
        _find_similar_components(nodes, texts, config),
    )
    min_ranks = labelled.groupBy("component").agg(F.min("rank").alias("head"))
    canonical_lookup = salted_join(labelled, min_ranks, ["component"]).select(
        "fingerprint", "head"
    )
    rows = salted_join(
        sketches.select(*ROW_KEY, "rank", "n_shingles", "fingerprint"),
        canonical_lookup,
        ["fingerprint"],
        "left",
    )
    canonical_rank = F.coalesce("head", "rank")
    is_kept = canonical_rank == F.col("rank")
    decisions = rows.select(
        *ROW_KEY,
        "n_shingles",
        canonical_rank["doc"].alias("component_id"),
        is_kept.alias("kept"),
    )
    return materialise(decisions.distinct(), "verdicts")


def _add_component_labels(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add each ``node``'s ``component``, which is its own id unless it is connected to a smaller one."""
    return df.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def _find_similar_components(
    nodes: DataFrame, texts: DataFrame, config: Similarity
) -> DataFrame:
    """Find the connected components of the graph of verified near-duplicate pairs."""
    memberships = _find_candidate_buckets(nodes, config)
    # A node's most likely matches are in its largest bucket, so use that bucket's hub as the blocking key.
    blocking_keys = memberships.groupBy("node").agg(
        F.max_by("hub", F.struct("n_nodes", -F.col("hub"))).alias("anchor")
    )
    candidates = materialise(
        nodes.join(blocking_keys, "node").drop("fingerprint", "rank"), "candidates"
    )
    with_texts = salted_join(
        _prefilter_by_bitmap(texts, candidates, "text_hash"), candidates, ROW_KEY
    )
    payload = materialise(
        with_texts.select("node", "signature", "text").dropDuplicates(["node"]),
        "candidate-texts",
    )

    node_blocks = _assign_blocks(
        candidates.select("node", "load", F.col("anchor").alias("family"))
    )
    initial_components = connected_components(
        _verify_candidates(
            _build_intra_block_tiles(node_blocks, memberships), payload, config
        )
    )
    remaining_edges = _verify_candidates(
        _build_remaining_tiles(
            _add_component_labels(node_blocks, initial_components), memberships
        ),
        payload,
        config,
    )
    return connected_components(initial_components.union(remaining_edges))


def _find_candidate_buckets(nodes: DataFrame, config: Similarity) -> DataFrame:
    """Return one row per ``node`` in each multi-node ``bucket``, with the bucket's size and minimum node (``hub``)."""
    bands = (
        F.substring("signature", 1 + band * BAND_HASHES, BAND_HASHES)
        for band in range(config.n_bands)
    )
    bucket_keys = F.array(
        *(F.xxhash64(F.lit(band_index), band) for band_index, band in enumerate(bands))
    )
    memberships = nodes.select("node", F.explode(bucket_keys).alias("bucket"))
    buckets = memberships.groupBy("bucket").agg(
        F.count("*").alias("n_nodes"), F.min("node").alias("hub")
    )
    shared = materialise(buckets.filter(F.col("n_nodes") > 1), "buckets")
    return materialise(
        salted_join(
            _prefilter_by_bitmap(memberships, shared, "bucket"), shared, ["bucket"]
        ),
        "seats",
    )


def _prefilter_by_bitmap(df: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Keep rows whose hash in ``column`` may be in ``keys``, to avoid shuffling the rest. Allows false positives.

    The filter is a broadcast bitmap of at most ``_BITMAP_WORDS`` longs, regardless of the number of keys.
    """
    word_index = F.pmod(F.shiftright(column, 6), _BITMAP_WORDS).alias("word")
    bit_index = F.pmod(column, 64).cast("int")
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
    bitmap = keys.groupBy(word_index).agg(F.bit_or(bit_mask).alias("bits"))
    probed = df.select("*", word_index).join(F.broadcast(bitmap), "word")
    return probed.filter(F.getbit("bits", bit_index) == 1).select(df.columns)


def _block_key(block_index: Column) -> Column:
    return F.struct("family", block_index.cast("long").alias("number"))


def _assign_blocks(nodes: DataFrame) -> DataFrame:
    """Add ``block`` by hashing each ``family`` (blocking key) into ``n_blocks`` blocks with a ``load`` of about one."""
    counts = nodes.groupBy("family").agg(F.ceil(F.sum("load")).alias("n_blocks"))
    joined = salted_join(nodes, counts, ["family"])
    return materialise(
        joined.withColumn(
            "block", _block_key(F.pmod(F.xxhash64("node"), F.col("n_blocks")))
        ),
        "blocks",
    )


def _build_intra_block_tiles(
    node_blocks: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Build one tile per block, containing its nodes and the most frequent hubs of their buckets."""
    hub_counts = memberships.join(node_blocks, "node").groupBy("block", "hub").count()
    rank = F.row_number().over(
        Window.partitionBy("block").orderBy(F.desc("count"), "hub")
    )
    top_hubs = (
        hub_counts.withColumn("place", rank)
        .filter(F.col("place") <= _MAX_HUBS_PER_TILE)
        .select("block", "hub")
    )
    tile_nodes = node_blocks.select("block", "node").union(top_hubs).distinct()
    tile_columns = {
        "low": F.col("block"),
        "high": F.col("block"),
        "is_low": F.lit(True),
    }
    return tile_nodes.withColumns({"component": F.col("node"), **tile_columns})


def _find_candidate_families(nodes: DataFrame, memberships: DataFrame) -> DataFrame:
    """Pair each ``node`` with every ``family`` (and its ``n_blocks``) that it shares an unresolved bucket with.

    A bucket is resolved if its nodes are all in one component or one first-pass block (``home``). Near-duplicates
    share most of their buckets with the same set of families, so each bucket is first reduced to a digest of that
    set (``company``).
    """
    bounds = [
        agg_fn(name).alias(f"{agg_fn.__name__}_{name}")
        for name in ("component", "home")
        for agg_fn in (F.min, F.max)
    ]
    bucket_families = (
        memberships.join(nodes, "node")
        .groupBy("bucket", "family", "n_blocks")
        .agg(*bounds)
    )
    window = Window.partitionBy("bucket")
    has_multiple = [
        F.min(f"min_{name}").over(window) < F.max(f"max_{name}").over(window)
        for name in ("component", "home")
    ]
    digests = {
        name: F.bit_xor(F.xxhash64(F.lit(name), "family")).over(window)
        for name in ("company", "company_too")
    }
    bucket_families = bucket_families.withColumns(
        {"is_open": has_multiple[0] & has_multiple[1], **digests}
    ).filter("is_open")
    bucket_families = materialise(
        bucket_families.select("bucket", *digests, "family", "n_blocks"), "open-buckets"
    )

    node_digests = salted_join(
        memberships.select("bucket", "node"),
        bucket_families.select("bucket", *digests).distinct(),
        ["bucket"],
    )
    node_families = salted_join(
        node_digests.drop("bucket").distinct(),
        bucket_families.drop("bucket").distinct(),
        list(digests),
    )
    return node_families.drop(*digests).distinct()


def _build_remaining_tiles(node_blocks: DataFrame, memberships: DataFrame) -> DataFrame:
    """Build tiles covering every pair of nodes that share a bucket but are not yet in the same component."""
    node_blocks = materialise(
        node_blocks.withColumnRenamed("block", "home").drop("n_blocks"), "homes"
    )
    # A large component gets its own family, whose blocks need no comparison with each other. Small ones stay pooled.
    sizes = node_blocks.groupBy("component").agg(
        (F.sum("load") >= 0.5).alias("is_whole")
    )
    family_id = F.when(F.col("is_whole"), F.col("component")).otherwise(F.col("family"))
    nodes = salted_join(node_blocks, sizes, ["component"]).withColumn(
        "family", F.struct("is_whole", family_id.alias("name"))
    )
    nodes = _assign_blocks(materialise(nodes.drop("is_whole"), "families"))

    candidates = _find_candidate_families(nodes, memberships).join(
        nodes.select("node", "component", "block"), "node"
    )
    candidates = candidates.filter(
        ~F.col("family.is_whole") | (F.col("family") != F.col("block.family"))
    )
    candidates = candidates.withColumn(
        "number", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    )
    block = F.col("block")
    other_block = _block_key(F.col("number"))
    low = F.least(block, other_block)
    high = F.greatest(block, other_block)
    return candidates.select(
        "node",
        "component",
        low.alias("low"),
        high.alias("high"),
        (block == low).alias("is_low"),
    )


def _verify_candidates(
    tiles: DataFrame, payload: DataFrame, config: Similarity
) -> DataFrame:
    """Verify the candidate pairs in each (``low``, ``high``) tile and return the edges that merge their components."""
    pruning_thresholds = config.least_matches()

    def verify_tile(tile: pa.Table) -> pa.Table:
        labels = tile["component"].to_numpy()
        is_low = tile["is_low"].to_numpy()
        signatures = to_byte_buffer(tile["signature"].combine_chunks())[0].reshape(
            len(labels), -1
        )
        should_compare = (is_low[:, None] != is_low) | tile["is_one_block"][0].as_py()
        candidates = np.nonzero(
            compute_band_matches(signatures)
            & should_compare
            & (labels[:, None] < labels)
        )
        remaining_pairs = prune_candidates(signatures, *candidates, pruning_thresholds)
        merged = merge_verified_pairs(
            tile["text"].combine_chunks(), labels, *remaining_pairs, config
        )
        return pa.table(
            {"node": labels[merged != labels], "component": merged[merged != labels]}
        )

    # Cast the block pair to a string, since grouping needs a primitive key.
    tile_key = F.struct("low", "high").cast("string")
    is_one_block = F.col("low") == F.col("high")
    keyed = tiles.select(
        "node",
        "component",
        "is_low",
        tile_key.alias("tile"),
        is_one_block.alias("is_one_block"),
    )
    return (
        repartition_by_keys(keyed.join(payload, "node"), "tile")
        .groupBy("tile")
        .applyInArrow(verify_tile, "node long, component long")
    )
