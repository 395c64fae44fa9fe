"""Group near-duplicate documents using MinHash LSH and odd sketches.

Documents with identical shingle sets are deduplicated first. Those that then share an LSH bucket
become candidates, which are filtered by their odd sketches and verified against the full shingle
sets. No bucket is ever exploded into all of its pairs:

1. Compare each candidate with one pivot: the closest of the first members of its buckets. This
   connects most groups, of any size, with one comparison per document. A pivot's text is sent to a
   task only once, however many candidates are compared with it there.
2. In buckets that still contain many groups, such as pages that share a template, prune members
   that provably have too many exclusive shingles to match any other. Compare the rest with the
   member that has the fewest.
3. Merge buckets that contain largely the same documents, to avoid comparing these once per band.
4. Randomly split large merged buckets into disjoint sub-buckets of bounded size, and merge the
   groups found in them. Repeat while this removes enough groups. This connects documents that
   match some other members but no pivot, such as form letters.
5. Split buckets that still contain several groups into tiles of bounded size, and compare all
   sketches across groups within each tile, so no edge is missed. The largest group is never
   compared with itself.
"""

import math
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    collect_list,
    count_distinct,
    explode,
    first,
    greatest,
    least,
    lit,
    max_by,
    octet_length,
    pmod,
    posexplode,
    sequence,
    shiftright,
    struct,
    transform,
    when,
    xxhash64,
)

from marketlens.functions.conditions import filled
from marketlens.functions.numbers import ceil_div
from marketlens.llm.dedup.components import find_connected_components
from marketlens.llm.dedup.sketches import (
    CANDIDATE_SCHEMA,
    SHINGLE_OWNER_SCHEMA,
    SIGNATURE_SCHEMA,
    SKETCH_WORDS,
    SimilarityConfig,
)
from marketlens.llm.tables import deduplicate_by_id, stored_steps, text_or_empty
from marketlens.operators.joins import lookup_join
from marketlens.operators.ordering import build_ordered_groups
from marketlens.operators.sequences import with_running_total
from marketlens.session import get_shuffle_partitions
from marketlens.sources.scratch import Store, materialize, release

DEFAULT_SIMILARITY = SimilarityConfig()
BLOCK_DOCUMENTS = 256

# Shingles per slot in a block, so that long documents count as several documents.
_SHINGLES_PER_PARTITION = 4096
# With at most this many blocks outside a bucket's largest group, tiling is cheaper than pruning.
_LARGE_BUCKET_BLOCKS = 2
# Repeat the random split if the last one left at most this fraction of the groups in large buckets.
_RESHUFFLE_THRESHOLD = 0.75
_EDGE_SCHEMA = "node bigint, parent bigint"


def find_near_duplicate_groups(
    documents: DataFrame,
    similarity: SimilarityConfig = DEFAULT_SIMILARITY,
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return `n_shingles`, `component_id` and a `kept` flag for each document.

    The component id is the smallest `doc_id` among transitively connected near duplicates, and
    that document is the one kept. A text shorter than the shingle size forms a single shingle.
    A null text, or one without words, has an empty shingle set and matches nothing. Rows with a
    null id are dropped, and rows that share an id are deduplicated, keeping the greatest text.
    """
    return _compute_groups(
        deduplicate_by_id(documents, "doc_id", "text"), similarity, block_documents
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Keep one row per group, as chosen by `find_near_duplicate_groups`, with all its columns."""
    documents = deduplicate_by_id(documents, "doc_id", "text")
    groups = _compute_groups(documents, similarity, BLOCK_DOCUMENTS)
    # Materialize the ids so Spark knows their size and, if small, avoids shuffling the texts.
    duplicate_ids = materialize(groups.filter(~col("kept")).select("doc_id"))
    release(groups)
    return documents.join(
        duplicate_ids, documents["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def _compute_groups(
    documents: DataFrame, similarity: SimilarityConfig, block_documents: int
) -> DataFrame:
    texts = documents.select(col("doc_id").cast("bigint"), text_or_empty())
    with stored_steps(documents.sparkSession) as store:
        signatures = store(texts.mapInArrow(similarity.signatures, SIGNATURE_SCHEMA))
        shingle_sets = store(_deduplicate_shingle_sets(signatures))
        members = store(_find_shared_buckets(shingle_sets, store))
        candidates = store(_build_candidates(members, shingle_sets, texts, store))

        components = find_connected_components(
            _link_to_pivots(members, candidates, similarity)
        )
        members = store(_add_component_labels(members, components))
        mixed_buckets = store(_find_multi_group_buckets(members, block_documents))
        large_buckets = mixed_buckets.filter(col("other_blocks") > _LARGE_BUCKET_BLOCKS)
        if not large_buckets.isEmpty():
            large_bucket_members = members.join(large_buckets, "bucket", "left_semi")
            viable_members = store(
                _prune_bucket_members(
                    large_bucket_members, candidates, similarity, store
                )
            )
            components = _merge_components(
                components, _link_to_pivots(viable_members, candidates, similarity)
            )
            remaining_members = members.join(
                large_buckets, "bucket", "left_anti"
            ).unionByName(viable_members)
            members = store(
                _add_component_labels(remaining_members.drop("label"), components)
            )
            mixed_buckets = store(_find_multi_group_buckets(members, block_documents))

        members = store(
            _merge_buckets_by_pivot(
                store(members.join(mixed_buckets, "bucket", "left_semi")), store
            )
        )
        prev_num_groups = math.inf
        for seed in count():
            mixed_buckets = store(_find_multi_group_buckets(members, block_documents))
            large_buckets = mixed_buckets.filter(
                col("other_blocks") > _LARGE_BUCKET_BLOCKS
            )
            [num_groups] = large_buckets.agg(F.sum("groups")).first()
            if not num_groups or num_groups > _RESHUFFLE_THRESHOLD * prev_num_groups:
                break
            sub_buckets = _split_large_buckets(members, large_buckets, candidates, seed)
            components = _merge_components(
                components,
                _verify_candidate_pairs(sub_buckets, candidates, similarity, store),
            )
            members, prev_num_groups = (
                store(_add_component_labels(members.drop("label"), components)),
                num_groups,
            )

        tiles = _tiles(members, mixed_buckets, candidates)
        components = _merge_components(
            components, _verify_candidate_pairs(tiles, candidates, similarity, store)
        )

        labels = _add_component_labels(shingle_sets, components).select(
            "digest", "label"
        )
        component_id = coalesce("label", "doc_id")
        groups = materialize(
            signatures.join(labels, "digest", "left").select(
                "doc_id",
                "n_shingles",
                component_id.alias("component_id"),
                (component_id == col("doc_id")).alias("kept"),
            )
        )
        release(components)
    return groups


def _deduplicate_shingle_sets(signatures: DataFrame) -> DataFrame:
    """Return one row per distinct non-empty shingle set, with its smallest `doc_id`."""
    signature_aggs = (
        first(name).alias(name) for name in ("n_shingles", "bands", "sketch")
    )
    non_empty = signatures.filter(col("n_shingles") > 0)
    return non_empty.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), *signature_aggs
    )


def _find_shared_buckets(shingle_sets: DataFrame, store: Store) -> DataFrame:
    """Return the members of multi-document buckets, with each bucket's smallest id as `pivot`."""
    members = shingle_sets.select(
        "doc_id",
        ceil_div(col("n_shingles"), _SHINGLES_PER_PARTITION).alias("places"),
        posexplode("bands").alias("band", "bucket"),
    )
    pivots = store(
        members.groupBy("bucket")
        .agg(F.min("doc_id").alias("pivot"), F.count("*").alias("size"))
        .filter(col("size") > 1)
    )
    return lookup_join(members, pivots, ["bucket"], "inner", sizes="size").drop("size")


def _build_candidates(
    members: DataFrame, shingle_sets: DataFrame, texts: DataFrame, store: Store
) -> DataFrame:
    """Return the signature and text of each document that shares a bucket.

    Both sides are first filtered by candidate id. If Spark can broadcast the ids, only candidate
    texts are shuffled. Otherwise all three joins share one shuffle.
    """
    ids = store(members.select("doc_id").distinct())
    return shingle_sets.join(ids, "doc_id", "left_semi").join(
        texts.join(ids, "doc_id"), "doc_id"
    )


def _merge_buckets_by_pivot(members: DataFrame, store: Store) -> DataFrame:
    """Merge buckets whose members have the same minimum pivot, if that leaves fewer pairs.

    A merged bucket does not belong to a single band, so it gets band 0, where no pair is skipped.
    """
    min_pivots = members.groupBy("doc_id").agg(F.min("pivot").alias("home"))
    buckets = store(
        members.join(min_pivots, "doc_id")
        .groupBy("bucket")
        .agg(F.min("home").alias("home"), F.count("*").alias("size"))
    )
    keyed_members = store(members.join(buckets, "bucket"))
    merge_keys = store(
        keyed_members.groupBy("home")
        .agg((count_distinct("doc_id") ** 2 < F.sum(col("size") * 1.0)).alias("pays"))
        .filter("pays")
    )
    bucket = when(col("pays"), xxhash64("home")).otherwise(col("bucket"))
    band = when(col("pays"), 0).otherwise(col("band"))
    return (
        keyed_members.join(merge_keys, "home", "left")
        .select(bucket.alias("bucket"), band.alias("band"), "doc_id", "places", "label")
        .distinct()
    )


def _prune_bucket_members(
    members: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
    store: Store,
) -> DataFrame:
    """Drop members that cannot match another group in their bucket, and reassign `pivot`.

    A shingle is exclusive (`own`) if no member with another `label` has it. The new pivot is the
    member with the fewest exclusive shingles, so a document whose similarity upper bound against
    the pivot is below the threshold cannot match any other member either.
    """
    texts = candidates.join(members.select("doc_id", "label").distinct(), "doc_id")
    exclusive_counts = _count_exclusive_shingles(
        texts.select("doc_id", "label", "text"), similarity, store
    )
    counts = store(
        texts.select("doc_id", "n_shingles")
        .join(exclusive_counts, "doc_id", "left")
        .fillna(0)
    )
    pivots = store(
        members.join(counts, "doc_id")
        .groupBy("bucket")
        .agg(F.min(struct("own", "doc_id")).alias("plainest"))
    )
    max_intersection = col("n_shingles") - col("own")
    min_union = col("n_shingles") + col("plainest.own")
    return (
        members.join(counts, "doc_id")
        .join(pivots, "bucket")
        .filter(100 * max_intersection >= similarity.percent * min_union)
        .withColumn("pivot", col("plainest.doc_id"))
        .select(*members.columns)
    )


def _count_exclusive_shingles(
    texts: DataFrame, similarity: SimilarityConfig, store: Store
) -> DataFrame:
    """Count each document's shingles that occur only under its `label`, omitting zero counts.

    A shingle seen under several labels within a batch is emitted once, with a null owner, so
    template shingles are not shuffled once per page.
    """
    owners = store(texts.mapInArrow(similarity.holders, SHINGLE_OWNER_SCHEMA))
    is_exclusive = (F.min("label") == F.max("label")) & (
        F.count("label") == F.count("*")
    )
    exclusive_shingles = (
        owners.groupBy("shingle").agg(is_exclusive.alias("is_own")).filter("is_own")
    )
    doc_shingles = owners.filter(filled("doc_id")).join(
        exclusive_shingles, "shingle", "left_semi"
    )
    return doc_shingles.groupBy("doc_id").agg(F.count("*").alias("own"))


def _link_to_pivots(
    members: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare each document with its closest pivot by sketch distance; return matches as edges."""
    sketches = candidates.select("doc_id", "sketch")
    non_pivots = members.filter(col("doc_id") != col("pivot")).select("doc_id", "pivot")
    pairs = (
        lookup_join(
            non_pivots.distinct(),
            sketches.toDF("pivot", "pivot_sketch"),
            ["pivot"],
            "inner",
        )
        .join(sketches, "doc_id")
        .withColumn("odd_bits", _hamming_distance(col("sketch"), col("pivot_sketch")))
        .filter(col("odd_bits") <= similarity.max_odd_bits)
        .groupBy("doc_id")
        .agg(F.min(struct("odd_bits", "pivot")).alias("closest"))
        .select("doc_id", "closest.pivot")
    )
    return _colocate_with_pivots(pairs, candidates).mapInArrow(
        similarity.confirm_with_pivots, _EDGE_SCHEMA
    )


def _colocate_with_pivots(pairs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Hash-partition the texts by `doc_id`, sorting each after a copy of its pivot's text.

    A pivot is replicated at most once per partition, even if a third of all documents share it.
    """
    num_partitions = get_shuffle_partitions(pairs.sparkSession)
    partition_id = pmod(xxhash64("doc_id"), lit(num_partitions)).cast("int")
    return (
        pairs.withColumn("partition", partition_id)
        .withColumn("doc_id", explode(array("pivot", "doc_id")))
        .distinct()
        .join(candidates.select("doc_id", "text"), "doc_id")
        .repartitionById(num_partitions, "partition")
        .sortWithinPartitions("pivot", col("doc_id") != col("pivot"))
    )


def _hamming_distance(sketch: Column, other: Column) -> Column:
    return sum(
        bit_count(sketch[word].bitwiseXOR(other[word])) for word in range(SKETCH_WORDS)
    )


def _verify_candidate_pairs(
    tiles: DataFrame, candidates: DataFrame, similarity: SimilarityConfig, store: Store
) -> DataFrame:
    """Filter the pairs in `tiles` by sketch and return the verified near duplicates as edges."""
    candidate_groups = store(
        tiles.mapInArrow(similarity.screen, CANDIDATE_SCHEMA).distinct()
    )
    return _with_texts(candidate_groups, candidates).mapInArrow(
        similarity.confirm, _EDGE_SCHEMA
    )


def _with_texts(groups: DataFrame, candidates: DataFrame) -> DataFrame:
    """Collect each bounded group's texts as `members`, balancing text size across partitions."""
    num_partitions = get_shuffle_partitions(groups.sparkSession)
    size = col("n_shingles")
    hash_ordered = build_ordered_groups(
        groups.withColumn("group", xxhash64("doc_ids")), [], ["group"]
    )
    partition_id = ((col("dealt") - size) / col("total") * num_partitions).cast("int")
    return (
        with_running_total(hash_ordered, size, "dealt", "total")
        .select(
            partition_id.alias("partition"), "group", explode("doc_ids").alias("doc_id")
        )
        .join(candidates.select("doc_id", "text"), "doc_id")
        .repartitionById(num_partitions, "partition")
        .groupBy("partition", "group")
        .agg(
            collect_list(struct("doc_id", "text")).alias("members"),
            F.sum(octet_length("text")).alias("n_bytes"),
        )
    )


def _merge_components(components: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge `components` along new `edges` into a new scratch table, releasing the old one."""
    merged = find_connected_components(edges.union(components.select("node", "parent")))
    release(components)
    return merged


def _add_component_labels(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Add a `label` column with the smallest id in each document's component."""
    joined = rows.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.select(*rows.columns, coalesce("parent", "doc_id").alias("label"))


def _find_multi_group_buckets(members: DataFrame, block_documents: int) -> DataFrame:
    """Return buckets with several `groups`, with block counts for the largest and for the rest."""
    max_group_size = F.max("places")
    return (
        members.groupBy("bucket", "label")
        .agg(F.sum("places").alias("places"))
        .groupBy("bucket")
        .agg(
            F.count("*").alias("groups"),
            max_by("label", "places").alias("main_label"),
            ceil_div(max_group_size, block_documents).alias("main_blocks"),
            ceil_div(F.sum("places") - max_group_size, block_documents).alias(
                "other_blocks"
            ),
        )
        .filter(col("other_blocks") > 0)
    )


def _split_large_buckets(
    members: DataFrame, large_buckets: DataFrame, candidates: DataFrame, seed: int
) -> DataFrame:
    """Randomly assign each member of `large_buckets` to one sub-bucket of about two blocks."""
    num_sub_buckets = ceil_div(col("main_blocks") + col("other_blocks"), 2)
    sub_bucket = pmod(xxhash64("doc_id", lit(seed)), num_sub_buckets)
    assigned = members.join(large_buckets, "bucket").withColumns(
        {"block": sub_bucket, "tiles": array(sub_bucket)}
    )
    return _collect_tile_members(assigned, candidates)


def _tiles(
    members: DataFrame, mixed_buckets: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Build tiles (block pairs) covering every pair of a bucket's `members` with different labels.

    Members outside the bucket's largest group are assigned to the first blocks. Each of those
    blocks is paired with itself and with all later blocks.
    """
    is_main = col("label") == col("main_label")
    doc_hash = xxhash64("doc_id")
    main_blocks = col("main_blocks")
    other_blocks = col("other_blocks")
    block = when(is_main, other_blocks + pmod(doc_hash, main_blocks)).otherwise(
        pmod(doc_hash, other_blocks)
    )
    paired_blocks = sequence(
        lit(0), when(is_main, other_blocks).otherwise(other_blocks + main_blocks) - 1
    )

    def get_tile_id(paired_block: Column) -> Column:
        low = least("block", paired_block)
        high = greatest("block", paired_block)
        return (
            low * (other_blocks + main_blocks) - shiftright(low * (low + 1), 1) + high
        )

    assigned = members.join(mixed_buckets, "bucket").withColumn("block", block)
    return _collect_tile_members(
        assigned.withColumn("tiles", transform(paired_blocks, get_tile_id)), candidates
    )


def _collect_tile_members(
    assigned_members: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Collect the `members` of each tile that contains more than one label.

    A bucket's `tiles` are numbered consecutively and partitioned round-robin to avoid skew.
    """
    num_partitions = get_shuffle_partitions(assigned_members.sparkSession)
    partition_id = pmod(F.hash("bucket") + col("tile"), lit(num_partitions)).cast("int")
    member = struct("doc_id", "label", "block", "n_shingles", "sketch", "bands")
    return (
        assigned_members.join(
            candidates.select("doc_id", "n_shingles", "bands", "sketch"), "doc_id"
        )
        .withColumn("tile", explode("tiles"))
        .withColumn("partition", partition_id)
        .repartitionById(num_partitions, "partition")
        .groupBy("partition", "bucket", "band", "tile")
        .agg(
            collect_list(member).alias("members"),
            (F.min("label") != F.max("label")).alias("is_mixed"),
        )
        .filter("is_mixed")
        .select("band", "members")
    )
