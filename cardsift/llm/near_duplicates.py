"""MinHash near-deduplication using an inverted index on signature coordinates.

1. Collapse all documents with the same shingle set into a single node.
2. Index each node by its 64 coordinate-value pairs and compute the posting list sizes.
3. Prefix filtering: two nodes that collide in T coordinates share one of their 64 - T + 1 shortest
   lists. Only those lists are merged, which filters out nodes with fewer than T shared values.
4. List skipping: the longer lists, which come from boilerplate, are never scanned. A pair's
   collisions in them are counted from the signatures, and only in the first list the pair shares.
5. Verify pairs with T collisions against their full sets of 64-bit shingle hashes. Tasks return a
   spanning forest instead of all pairs, and its connected components are the duplicate groups.

A posting list that is too large for one task is split into blocks. Each block is compared with
itself, then with the list's highest-degree nodes, and finally with the other blocks, skipping nodes
that are already connected or have too many unique shingles to match. No list is truncated. For
prefix filtering and list skipping, see Li, Lu and Lu, "Efficient Merging and Filtering Algorithms
for Approximate String Searches", 2008.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    monotonically_increasing_id,
    struct,
    when,
    zeroifnull,
)

from cardsift.llm import tiling
from cardsift.llm.batches import (
    Columns,
    arrow_schema,
    explode_texts,
    map_texts,
    to_record_batch,
    with_struct_fields,
)
from cardsift.llm.components import connected_components
from cardsift.llm.groups import document_key, map_groups
from cardsift.llm.minhash import (
    NUM_PERMUTATIONS,
    SimilarityConfig,
    Tiles,
    shingle_sets,
    compute_sketches,
)
from cardsift.llm.texts import Texts, binary_array, offsets_to_parent_indices
from cardsift.llm.tiling import BLOCK_WEIGHT, WEIGHT
from cardsift.operators.lanes import (
    replicate_per_salt,
    salt_expr,
    salt_bitmask,
    add_group_aggregates,
)
from cardsift.sources.workspace import materialize

# Maximum number of candidates (about 60 bytes each) to broadcast when joining to their texts.
MAX_BROADCAST_ROWS = 500_000
_EDGE_SCHEMA = "node long, component long, degree long"


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Group documents into connected components by full-text similarity.

    Returns one row per input row; columns other than ``doc_id`` and ``text`` are ignored. Null
    texts and texts with no words never match. Rows are matched on text only, regardless of whether
    they share an id. A group's id is null only if all of its document ids are null.

    Args:
        block_weight: the posting list weight allotted to one task. Does not affect the result.

    Returns:
        ``doc_id``, ``n_shingles``, ``component_id`` (the group's smallest id) and ``kept``
        (whether ``doc_id`` equals ``component_id``).
    """
    return _assign_duplicate_groups(docs, similarity, block_weight).drop("document")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows kept by :func:`near_duplicate_groups`, deduplicated and with all columns."""
    kept_keys = (
        _assign_duplicate_groups(docs, similarity, BLOCK_WEIGHT)
        .filter("kept")
        .select("document")
    )
    rows = docs.select(document_key().alias("document"), struct("*").alias("row"))
    return (
        rows.join(kept_keys, "document", "left_semi")
        .dropDuplicates(["document"])
        .select("row.*")
    )


def _assign_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig, block_weight: int
) -> DataFrame:
    texts = docs.select(document_key().alias("document"), "text")
    sketches = _build_sketch_table(texts, similarity)
    candidates = _select_candidates(sketches, similarity)
    sets = _compute_candidate_shingles(texts, candidates, similarity)
    components = _find_components(candidates, sets, similarity, block_weight)
    return _assign_group_ids(sketches, components)


def _find_components(
    candidates: DataFrame,
    sets: DataFrame,
    similarity: SimilarityConfig,
    block_weight: int,
) -> DataFrame:
    """Return the ``component`` of each ``node``, omitting the smallest node of each group."""
    singleton_postings = _prefix_postings(candidates).withColumn(
        "component", col("node")
    )
    edges = _links(tiling.blocks(singleton_postings, block_weight), sets, similarity)
    components = connected_components(edges)
    skewed_candidates = candidates.filter(
        array_max("prefix.list_weight") > block_weight
    )
    if not skewed_candidates.count():
        return components
    skewed_postings = _prefix_postings(skewed_candidates).filter(
        col("list_weight") > block_weight
    )
    skewed_postings = materialize(skewed_postings, "postings")

    def merge_components(current: DataFrame, tiles: DataFrame) -> DataFrame:
        new_edges = _links(tiles, sets, similarity).drop("degree")
        return (
            connected_components(current.union(new_edges))
            if new_edges.count()
            else current
        )

    degrees = edges.groupBy("node").agg(F.sum("degree").alias("degree"))
    hub_tiles = tiling.blocks_with_hubs(
        _with_component(skewed_postings, components), degrees, block_weight
    )
    components = merge_components(components, hub_tiles)
    remaining = _with_component(
        _prune_postings(skewed_postings, sets, similarity), components
    )
    return merge_components(
        components, tiling.block_pairs(materialize(remaining, "postings"), block_weight)
    )


def _build_sketch_table(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each row's sketch and assign a ``node`` id, which is stable once materialized."""
    sketch_col = map_texts(
        lambda batch: compute_sketches(batch, similarity.shingle_words),
        "n_shingles long, digest binary, keys array<long>",
    )
    rows = with_struct_fields(texts, sketch_col).drop("text")
    return materialize(
        rows.withColumn("node", monotonically_increasing_id()), "sketches"
    )


def _select_candidates(sketches: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Select the distinct shingle sets that may have a match, with their posting list ``prefix``."""
    nodes = (
        sketches.filter("n_shingles > 0")
        .groupBy("digest", "n_shingles")
        .agg(F.min(struct("node", "document", "keys")).alias("first"))
        .select("digest", "n_shingles", "first.*")
    )
    postings = nodes.selectExpr("node", f"{WEIGHT} AS weight", "explode(keys) AS key")
    shared_postings = add_group_aggregates(
        postings,
        ["key"],
        "node",
        having=col("list_size") > 1,
        list_size=count("*"),
        list_weight=F.sum("weight"),
    )
    # Singleton lists sort first in every prefix and do not need to be merged.
    prefix_sql = f"slice(array_sort(lists), 1, size(lists) - {similarity.min_matches} + 1) AS prefix"
    prefixes = (
        shared_postings.groupBy("node")
        .agg(collect_list(struct("list_weight", "key")).alias("lists"))
        .filter(F.size("lists") >= similarity.min_matches)
        .selectExpr("node", prefix_sql)
    )
    signature = expr("transform(keys, key -> int(shiftright(key, 32)))")
    candidates = (
        nodes.join(prefixes, "node").withColumn("signature", signature).drop("keys")
    )
    return materialize(candidates, "candidates")


def _compute_candidate_shingles(
    texts: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Recompute candidates' ``shingles``, which is cheaper than storing them for all documents."""

    def hash_shingles(batch: Texts) -> Columns:
        return {
            "shingles": binary_array(*shingle_sets(batch, similarity.shingle_words))
        }

    candidate_keys = candidates.select("document", "node")
    if candidate_keys.count() <= MAX_BROADCAST_ROWS:
        candidate_keys = broadcast(candidate_keys)
    candidate_texts = (
        texts.join(candidate_keys, "document")
        .select("node", "text")
        .dropDuplicates(["node"])
    )
    hashed = with_struct_fields(
        candidate_texts, map_texts(hash_shingles, "shingles binary")
    )
    return materialize(hashed.drop("text"), "sets")


def _prefix_postings(candidates: DataFrame) -> DataFrame:
    """Explode prefixes to one row per list; ``earlier`` is a bitmask of preceding coordinates."""
    bit_sql = f"shiftleft(1L, int(list.key & {NUM_PERMUTATIONS - 1}))"
    mask_sql = (
        f"aggregate(slice(prefix, 1, place), 0L, (bits, list) -> bits | {bit_sql})"
    )
    posting_sql = (
        f"(own, place) -> struct(own.key, own.list_weight, {mask_sql} AS earlier)"
    )
    explode_sql = (
        f"inline(transform(prefix, {posting_sql})) AS (key, list_weight, earlier)"
    )
    return candidates.selectExpr("node", "n_shingles", "signature", explode_sql)


def _prune_postings(
    postings: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop postings of nodes with too many unique shingles to reach the similarity threshold.

    A node is weak if it cannot match even an equal-sized set containing all of its shared
    shingles. It can only match a smaller node, which cannot also be weak.
    """
    node_sets = sets.join(postings.select("node").distinct(), "node")
    unique_counts = (
        explode_texts(
            node_sets,
            _count_shingle_frequencies,
            "shingle long, holders long",
            source="shingles",
        )
        .groupBy("shingle")
        .agg(F.min("node").alias("node"), F.sum("holders").alias("holders"))
        .filter("holders = 1")
        .groupBy("node")
        .agg(count("*").alias("own"))
    )
    size = col("n_shingles")
    max_overlap = size - zeroifnull("own")
    min_partner_size = F.min(when(similarity.reached(max_overlap, size, size), size))
    with_counts = postings.join(
        materialize(unique_counts, "own-shingles"), "node", "left"
    )
    return (
        add_group_aggregates(
            with_counts, ["key"], "node", partner_size=min_partner_size
        )
        .filter(similarity.reached(max_overlap, size, col("partner_size")))
        .select(*postings.columns)
    )


def _count_shingle_frequencies(sets: Texts) -> tuple[np.ndarray, Columns]:
    """Return a batch's distinct shingles, their counts and the first set containing each."""
    shingles, first_indices, counts = np.unique(
        sets.data.view(np.int64), return_index=True, return_counts=True
    )
    return offsets_to_parent_indices(sets.offsets // 8)[first_indices], {
        "shingle": shingles,
        "holders": counts,
    }


def _links(
    tiles: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build edges by counting collisions per tile and verifying matches on their shingle sets."""
    edge_schema = arrow_schema(_EDGE_SCHEMA)

    def filter_by_collisions(
        rows: pa.RecordBatch, offsets: np.ndarray
    ) -> pa.RecordBatch:
        return Tiles(rows, offsets, similarity).with_a_match()

    def verify_matches(rows: pa.RecordBatch, offsets: np.ndarray) -> pa.RecordBatch:
        return to_record_batch(Tiles(rows, offsets, similarity).links(), edge_schema)

    matches = map_groups(tiles, "tile", filter_by_collisions, tiles.schema)
    return materialize(
        map_groups(matches.join(sets, "node"), "tile", verify_matches, _EDGE_SCHEMA),
        "links",
    )


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = rows.join(components, "node", "left")
    return joined.withColumn("component", coalesce("component", "node"))


def _assign_group_ids(sketches: DataFrame, components: DataFrame) -> DataFrame:
    """Use each group's smallest ``doc_id`` as its id and join it back to all rows by digest."""
    rows = sketches.select(
        "document",
        "document.doc_id",
        "n_shingles",
        "digest",
        "node",
        salt_expr("node").alias("lane"),
    )
    nodes = rows.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.min("node").alias("node"), salt_bitmask()
    )
    distinct_sets = _with_component(nodes, components)
    group_ids = add_group_aggregates(
        materialize(distinct_sets, "groups"),
        ["component"],
        "node",
        group_id=F.min("first_id"),
    )
    salted_group_ids = replicate_per_salt(
        group_ids.select("digest", "lanes", "group_id")
    )
    component_id = expr("IF(n_shingles = 0, doc_id, group_id)")
    return rows.join(salted_group_ids, ["digest", "lane"]).select(
        *("document", "doc_id", "n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )
