"""Near-duplicate detection with bottom-k MinHash sketches (Broder, "On the resemblance and containment of documents").

1. Sketch each document as its k smallest shingle hashes, using one hash function. Deduplicate identical shingle sets.
2. Find overlapping sketches with an inverted index. Prefix filtering indexes a sketch under only as many of its rarest
   values as are needed to find every sketch with enough overlap, so boilerplate does not create long posting lists.
3. Estimate similarity from the smallest values in the union of two sketches. Drop documents with no candidate match.
4. Compare only the texts of the remaining documents, verifying every link with exact Jaccard similarity.

Near-duplicates are merged into a cluster (the ``family`` column) with one comparison each. Similar clusters, such as
two revisions of a template, are separated by counting the shingles that occur in only one of them, which is also
linear. Only the documents that remain unresolved are compared with their whole candidate group, in blocks.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    floor,
    least,
    lit,
    log2,
    sort_array,
    struct,
    xxhash64,
)

from gridledger.llm.batches import eager_shuffle_cleanup
from gridledger.llm.documents import (
    get_wrapped_field_name,
    select_texts,
    unwrap_documents,
    wrap_documents,
)
from gridledger.llm.linking import (
    link_around_pivots,
    link_strays,
    find_connected_components,
)
from gridledger.llm.shingle_sets import (
    EstimatedSimilarity,
    ExactSimilarity,
    min_shared_hashes,
    compute_minhash_sketches,
    with_shingles,
)
from gridledger.operators.lookup import lookup_join
from gridledger.runtime.scratch import materialize

SKETCH_SIZE = 64
# False-negative probability of the sketches for a pair exactly at the threshold; it is lower for more similar pairs.
MISS_PROBABILITY = 1e-9
DOCUMENTS_PER_BLOCK = 512
# A document with more shingles than this counts as several documents when sizing blocks.
SHINGLES_PER_COST_UNIT = 512
# The first pass prunes loosely similar documents, whose shingles would otherwise keep a cluster from being pruned.
PRUNING_PASSES = 2


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    sketch_size: int = SKETCH_SIZE,
    documents_per_block: int = DOCUMENTS_PER_BLOCK,
) -> DataFrame:
    """Cluster near-duplicates and return ``n_shingles``, ``component_id`` and ``kept`` for each ``doc_id``.

    ``component_id`` is the smallest id in the connected component, and ``kept`` is true for the document with that id.
    Documents are linked if the Jaccard similarity of their shingle sets is at least ``threshold``. Words are split on
    ASCII whitespace, with A to Z lowercased. A text with too few words is a single shingle; a text with no words has no
    shingles and is never linked. Rows with a null ``doc_id`` are dropped. Rows that share a ``doc_id`` are treated as
    one document, with the links of all their texts and the largest shingle count. Long texts are not truncated, other
    columns are ignored, and empty input returns no rows.
    """
    texts = select_texts(documents).filter(col("doc_id").isNotNull())
    sketches = materialize(compute_minhash_sketches(texts, shingle_words, sketch_size))
    non_empty = sketches.filter(col("n_shingles") > 0)
    digest_groups = non_empty.groupBy("digest").agg(
        F.min("doc_id").alias("root"), count("*").alias("rows")
    )
    duplicates = lookup_join(
        non_empty.select("doc_id", "digest"),
        digest_groups.filter(col("rows") > 1),
        ["digest"],
        "inner",
    )
    duplicate_links = duplicates.filter(col("doc_id") != col("root")).select(
        "doc_id", "root"
    )
    canonical_ids = digest_groups.select(col("root").alias("doc_id"))

    min_overlap = min_shared_hashes(sketch_size, threshold, MISS_PROBABILITY)
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    with eager_shuffle_cleanup(documents.sparkSession):
        candidate_groups = _build_candidate_groups(
            _build_prefix_postings(non_empty, canonical_ids, sketch_size, min_overlap)
        )
        candidates = _filter_candidates_by_sketch(
            candidate_groups, non_empty, sketch_size, min_overlap, documents_per_block
        )
        links = _verify_candidate_links(
            candidates, texts, shingle_words, exact_threshold, documents_per_block
        )
        components = find_connected_components(
            links.union(materialize(duplicate_links))
        )

    shingle_counts = sketches.groupBy("doc_id").agg(
        F.max("n_shingles").alias("n_shingles")
    )
    return shingle_counts.join(components, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        coalesce("component_id", "doc_id").alias("component_id"),
        col("component_id").isNull().alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return the documents kept by ``find_near_duplicates``. For each ``doc_id``, keep the row whose text sorts first."""
    kept = find_near_duplicates(documents, shingle_words, threshold).filter("kept")
    rows = wrap_documents(documents).drop("text").join(kept, "doc_id", "left_semi")
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(
            col("row")[get_wrapped_field_name(documents, "text")]
        )
    )
    return unwrap_documents(
        rows.withColumn("place", row_number).filter(col("place") == 1), documents
    )


def _build_prefix_postings(
    sketches: DataFrame, canonical_ids: DataFrame, sketch_size: int, needed: int
) -> DataFrame:
    """Build a prefix-filtered inverted index over the shared sketch values of the canonical documents.

    A document's most frequent values are skipped, as they are too few to produce a match on their own. Two sketches
    with enough overlap are both indexed under the rarest value that they share.
    """
    postings = sketches.select("doc_id", "n_shingles", explode("sketch").alias("value"))
    frequencies = (
        postings.groupBy("value")
        .agg(count("*").alias("frequency"))
        .filter(col("frequency") > 1)
    )
    by_document = lookup_join(postings, frequencies, ["value"], "inner").groupBy(
        "doc_id", "n_shingles"
    )
    shared_values = by_document.agg(
        sort_array(collect_set(struct("frequency", "value"))).alias("shared"),
        F.sum(floor(4 * log2("frequency"))).alias("centrality"),
    )
    prefix_length = (
        F.size("shared")
        - ceil(least("n_shingles", lit(sketch_size)) * needed / sketch_size)
        + 1
    )
    candidates = shared_values.filter(prefix_length > 0).join(
        canonical_ids, "doc_id", "left_semi"
    )
    return materialize(
        candidates.select(
            "doc_id",
            "centrality",
            ceil(col("n_shingles") / SHINGLES_PER_COST_UNIT).alias("cost"),
            explode(F.slice("shared.value", 1, prefix_length.cast("int"))).alias(
                "value"
            ),
        )
    )


def _build_candidate_groups(postings: DataFrame) -> DataFrame:
    """Merge posting lists with the same most central document, so near-duplicates in many lists are compared once."""
    group_id = F.max(struct("centrality", "doc_id"))["doc_id"].alias("group")
    posting_lists = (
        postings.groupBy("value")
        .agg(group_id, count("*").alias("length"))
        .filter(col("length") > 1)
    )
    members = lookup_join(postings, posting_lists, ["value"], "inner").select(
        "group", "doc_id", "cost", "centrality"
    )
    return materialize(members.distinct())


def _filter_candidates_by_sketch(
    neighbours: DataFrame, sketches: DataFrame, size: int, needed: int, block_cost: int
) -> DataFrame:
    """Drop members whose sketch was compared with their whole candidate group and had no match."""
    estimated_links = link_around_pivots(
        neighbours.withColumn("cost", lit(1).cast("long")),
        sketches.select("doc_id", col("sketch").alias("payload")),
        partial(EstimatedSimilarity, size=size, needed=needed),
        block_cost,
    )
    candidates = estimated_links.filter(
        (col("doc_id") != col("root")) | col("payload").isNotNull()
    )
    candidate_keys = candidates.select(
        "group", explode(array("doc_id", "root")).alias("doc_id")
    )
    return materialize(
        neighbours.join(candidate_keys, ["group", "doc_id"], "left_semi")
    )


def _verify_candidate_links(
    members: DataFrame,
    texts: DataFrame,
    width: int,
    threshold: Fraction,
    block_cost: int,
) -> DataFrame:
    """Return links (``doc_id``, ``root``) with the same connectivity as all similar pairs in the candidate groups."""
    exact_matcher = partial(ExactSimilarity, width=width, threshold=threshold)
    compared = link_around_pivots(
        members, texts.withColumnRenamed("text", "payload"), exact_matcher, block_cost
    )
    links = compared.select("doc_id", "root")
    unmatched = compared.filter("is_stray")
    if unmatched.isEmpty():
        return links
    links = find_connected_components(links).toDF("doc_id", "root")
    unresolved = lookup_join(
        compared.drop("root"),
        materialize(unmatched.select("group").distinct()),
        ["group"],
        "inner",
    )
    cluster_id = coalesce("root", "doc_id").alias("family")
    members = lookup_join(unresolved, links, ["doc_id"]).select(
        "group", "doc_id", "cost", "payload", cluster_id
    )
    candidates = materialize(_filter_multi_family_groups(members).distinct())
    for _ in range(PRUNING_PASSES):
        if candidates.isEmpty():
            return links
        candidates = materialize(
            _filter_multi_family_groups(
                _prune_by_shingle_overlap(candidates, width, threshold)
            )
        )
    return links.union(link_strays(candidates, exact_matcher, block_cost))


def _filter_multi_family_groups(members: DataFrame) -> DataFrame:
    """Keep groups with more than one cluster (``family``), flagging members outside the largest as ``is_stray``."""
    cluster_costs = members.groupBy("group", "family").agg(F.sum("cost").alias("cost"))
    largest = F.max(struct("cost", "family"))["family"].alias("largest")
    groups = (
        cluster_costs.groupBy("group")
        .agg(largest, count("*").alias("families"))
        .filter(col("families") > 1)
    )
    unresolved = lookup_join(
        members, materialize(groups.drop("families")), ["group"], "inner"
    )
    return unresolved.withColumn("is_stray", col("family") != col("largest")).drop(
        "largest"
    )


def _prune_by_shingle_overlap(
    members: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Drop members that share too few shingles with the other clusters in their group to meet the threshold.

    The Jaccard upper bound assumes that all of a member's shared shingles occur in the group's smallest eligible set.
    """
    keyed_members = members.withColumn("member", xxhash64("group", "doc_id", "payload"))
    shingle_sets = with_shingles(
        keyed_members.select("group", "family", "member", col("payload").alias("text")),
        width,
    )
    postings = shingle_sets.select(
        "group", "family", "member", "n_shingles", explode("shingles").alias("shingle")
    )
    postings = postings.withColumn("shingle", xxhash64("group", "shingle"))
    shingle_flags = postings.groupBy("shingle").agg(
        (F.min("family") != F.max("family")).alias("is_shared")
    )
    shared_postings = lookup_join(
        postings,
        materialize(shingle_flags.filter("is_shared").select("shingle")),
        ["shingle"],
        "inner",
    )
    overlap_counts = shared_postings.groupBy("member", "n_shingles").agg(
        count("*").alias("shared")
    )

    def meets_threshold(union_size: Column) -> Column:
        return col("shared") * threshold.denominator >= union_size * threshold.numerator

    eligible = keyed_members.join(
        materialize(overlap_counts.filter(meets_threshold(col("n_shingles")))), "member"
    )
    min_sizes = materialize(
        eligible.groupBy("group").agg(F.min("n_shingles").alias("smallest"))
    )
    min_union_size = col("n_shingles") + col("smallest") - col("shared")
    return materialize(
        lookup_join(eligible, min_sizes, ["group"], "inner")
        .filter(meets_threshold(min_union_size))
        .select(members.columns)
    )
