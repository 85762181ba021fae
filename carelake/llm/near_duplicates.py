"""Cluster near-duplicate documents with b-bit MinHash and locality-sensitive hashing (LSH).

LSH bands generate candidate pairs, packed signatures estimate their similarity, and full shingle
sets verify them. The search only looks for edges that could merge two components, in three steps:

1. Documents with identical shingle sets are linked by fingerprint and reduced to one representative.
2. Each set is compared with the centres of its LSH buckets. This connects a near-duplicate cluster
   of any size with work linear in that size.
3. Buckets that still span multiple components are searched for edges between those components.
   Small buckets are compared pairwise. Oversized ones, typically caused by shared boilerplate, are
   first split by lossless prefix filtering on the full sets. Bucket sizes are never capped.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from carelake.functions.records import alias_columns, record
from carelake.llm.components import connected_components
from carelake.llm.corpus import (
    ROW_KEY,
    unique_column_name,
    row_key,
    materialize_for_join,
    text_or_empty,
    with_annotation_columns,
)
from carelake.llm.minhash import MinHash
from carelake.operators.joins import keep_matching, lookup
from carelake.operators.numbering import with_unique_key
from carelake.session import scratch_table

# Skip verifying candidates estimated at more than this many standard errors below the threshold.
MARGIN_STD_ERRORS = 5
CENTRES_PER_SET = 2
CROWDED_ABOVE = 16
TILE_SIDE = 1000


def mark_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, minhash: MinHash = MinHash()
) -> DataFrame:
    """Add ``n_shingles``, the near-duplicate cluster's ``component_id`` and a ``kept`` flag.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least
    ``threshold``. Each connected component is identified by its smallest ``doc_id``, and that
    document is kept. A text shorter than a shingle counts as one shingle. Texts that are null or
    have no words never match. Rows that share an id are treated as one document, linked through
    any of their texts. Rows with a null id have no component and are kept.
    """
    texts = docs.select(row_key("text").alias(ROW_KEY), text_or_empty().alias("text"))
    signatures = scratch_table(minhash.sign(texts))
    components = _SimilaritySearch(texts, minhash, threshold).groups(signatures)

    shingle_counts = signatures.select(
        ROW_KEY, col(ROW_KEY).id.alias("node"), "n_shingles"
    ).distinct()
    annotations = lookup(shingle_counts, components, "node").select(
        ROW_KEY,
        "n_shingles",
        *alias_columns(component_id=coalesce("other", "node"), kept=isnull("other")),
    )
    return with_annotation_columns(docs, row_key("text"), annotations)


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return the rows ``mark_near_duplicates`` keeps, unchanged and deduplicated by id and text."""
    texts = docs.select(row_key("text").alias(ROW_KEY), text_or_empty().alias("text"))
    signatures = scratch_table(minhash.sign(texts))
    components = _SimilaritySearch(texts, minhash, threshold).groups(signatures)

    key_col = unique_column_name(docs, "key")
    duplicate_ids = materialize_for_join(components.select(col("node").alias(key_col)))
    retained_docs = docs.join(duplicate_ids, col("doc_id") == col(key_col), "left_anti")
    # Only shuffle the texts if there are exact duplicate rows, which an anti join on id cannot remove.
    if not signatures.groupBy(ROW_KEY).count().filter(col("count") > 1).count():
        return retained_docs
    return (
        retained_docs.withColumn(key_col, row_key("text"))
        .dropDuplicates([key_col])
        .drop(key_col)
    )


class _SimilaritySearch:
    """Find near-duplicate edges among ``texts``, re-reading them only to check candidates."""

    def __init__(self, texts: DataFrame, minhash: MinHash, threshold: float) -> None:
        self._texts = texts
        self._scheme = minhash
        self._threshold = Fraction(str(threshold))
        self._least_estimate = threshold - MARGIN_STD_ERRORS * minhash.standard_error(
            threshold
        )

    def groups(self, signatures: DataFrame) -> DataFrame:
        """Map each linked id (``node``) to its component's smallest id (``other``).

        The smallest id of each component has no row of its own.
        """
        valid_signatures = signatures.filter(
            (col("n_shingles") > 0) & col(ROW_KEY).id.isNotNull()
        )
        signature_aggs = (
            any_value(name).alias(name) for name in ("n_shingles", "bits", "bands")
        )
        distinct_sets = valid_signatures.groupBy("fingerprint").agg(
            F.min(ROW_KEY).alias(ROW_KEY), *signature_aggs
        )
        sets = scratch_table(with_unique_key(distinct_sets, "set_id"))
        exact_edges = lookup(
            valid_signatures.select("fingerprint", col(ROW_KEY).id.alias("node")),
            sets.select("fingerprint", col(ROW_KEY).id.alias("other")),
            "fingerprint",
        ).drop("fingerprint")

        members = _get_bucket_members(sets)
        centre_edges = self._confirmed(self._pairs_with_centres(sets, members))
        components = connected_components(exact_edges.unionByName(centre_edges))
        merges = connected_components(
            self._confirmed(self._pairs_across(components, sets, members))
        )
        merged = lookup(components, merges.toDF("other", "onward"), "other")
        return merged.selectExpr(
            "node", "coalesce(onward, other) AS other"
        ).unionByName(merges)

    def _pairs_with_centres(self, sets: DataFrame, members: DataFrame) -> DataFrame:
        """Pair each set with the most similar centres of its buckets.

        A bucket's centre is the member with the largest total bucket size, as is typical of an
        original that the others were copied from.
        """
        centrality = members.groupBy("set_id").agg(F.sum("bucket_size").alias("reach"))
        centres = (
            lookup(members, centrality, "set_id")
            .groupBy("bucket")
            .agg(F.max(struct("reach", "set_id")).set_id.alias("centre"))
        )
        pairs = (
            lookup(members, centres, "bucket", how="inner")
            .filter(col("set_id") != col("centre"))
            .select("set_id", "centre")
            .distinct()
        )
        signature = record(
            ROW_KEY,
            "n_shingles",
            "bits",
            group=f"{ROW_KEY}.id",
            most_shared="n_shingles",
        )
        signatures = sets.select("set_id", signature)
        pairs = lookup(pairs, signatures.toDF("set_id", "one"), "set_id")
        pairs = lookup(pairs, signatures.toDF("centre", "another"), "centre")

        similarity_window = Window.partitionBy("set_id").orderBy(
            self._estimate().desc(), "centre"
        )
        ranked = pairs.filter(self._may_link()).withColumn(
            "rank", row_number().over(similarity_window)
        )
        return ranked.filter(col("rank") <= CENTRES_PER_SET)

    def _pairs_across(
        self, components: DataFrame, sets: DataFrame, members: DataFrame
    ) -> DataFrame:
        """Return candidate pairs of sets that share a bucket but are in different components."""
        labelled_sets = lookup(
            sets.withColumn("node", col(ROW_KEY).id), components, "node"
        ).select(
            "set_id",
            ROW_KEY,
            "n_shingles",
            "bits",
            coalesce("other", "node").alias("group"),
        )
        unresolved = scratch_table(
            _filter_multi_component_buckets(lookup(members, labelled_sets, "set_id"))
        )
        is_oversized = col("bucket_size") > CROWDED_ABOVE
        small_buckets = unresolved.filter(~is_oversized).withColumn(
            "most_shared", col("n_shingles")
        )

        sets_to_split = scratch_table(
            unresolved.filter(is_oversized).select(labelled_sets.columns).distinct()
        )
        prefixes = _filter_multi_component_buckets(
            self._prefixes(sets_to_split.drop("bits"))
        )
        prefix_buckets = lookup(
            prefixes, sets_to_split.select("set_id", ROW_KEY, "bits"), "set_id"
        )
        return _generate_tiled_pairs(
            scratch_table(small_buckets.unionByName(prefix_buckets))
        ).filter(self._may_link())

    def _prefixes(self, sets: DataFrame) -> DataFrame:
        """Prefix filter: emit a ``bucket`` per shingle that could be a match's rarest shared one.

        In that case the overlap is at most ``most_shared``: the shingle itself plus the more
        frequent ones. For boilerplate shingles this bound is too low to meet the threshold, so they
        produce no bucket.
        """
        texts = lookup(
            self._texts, materialize_for_join(sets), ROW_KEY, how="inner"
        ).dropDuplicates([ROW_KEY])
        shingled = scratch_table(self._scheme.shingled(texts.drop(ROW_KEY)))
        shingle_rows = shingled.withColumn("bucket", explode("shingles")).drop(
            "shingles"
        )
        shared_shingles = (
            shingle_rows.groupBy("bucket")
            .agg(*alias_columns(holders=count("*"), smallest=F.min("n_shingles")))
            .filter(col("holders") > 1)
        )
        frequency_window = Window.partitionBy("set_id").orderBy(
            desc("holders"), "bucket"
        )
        max_overlap = col("most_shared")
        set_size = col("n_shingles")
        min_union = set_size + greatest(col("smallest") - max_overlap, lit(0))
        return scratch_table(
            lookup(shingle_rows, shared_shingles, "bucket", how="inner")
            .withColumn(
                "most_shared", row_number().over(frequency_window).cast("bigint")
            )
            .filter(self._reaches(max_overlap, min_union))
            .drop("holders", "smallest")
        )

    def _estimate(self) -> Column:
        return self._scheme.estimate("one.bits", "another.bits")

    def _may_link(self) -> Column:
        max_overlap = least("one.most_shared", "another.most_shared")
        min_union = col("one.n_shingles") + col("another.n_shingles") - max_overlap
        return self._reaches(max_overlap, min_union) & (
            self._estimate() >= self._least_estimate
        )

    def _reaches(self, intersection_size: Column, union_size: Column) -> Column:
        return (
            intersection_size * self._threshold.denominator
            >= union_size * self._threshold.numerator
        )

    def _confirmed(self, candidates: DataFrame) -> DataFrame:
        """Verify candidates by exact Jaccard similarity and return edges between their components.

        Only the candidates' texts are shuffled.
        """
        key_cols = alias_columns(one=f"one.{ROW_KEY}", another=f"another.{ROW_KEY}")
        component_cols = alias_columns(node="one.group", other="another.group")
        pairs = scratch_table(candidates.select(*key_cols, *component_cols).distinct())
        candidate_keys = materialize_for_join(
            pairs.select(explode(array("one", "another")).alias(ROW_KEY)).distinct()
        )
        texts = scratch_table(
            keep_matching(self._texts, candidate_keys, ROW_KEY).dropDuplicates(
                [ROW_KEY]
            )
        )
        pairs = lookup(pairs, texts.toDF("one", "text"), "one")
        pairs = lookup(pairs, texts.toDF("another", "other_text"), "another")
        overlaps = self._scheme.overlaps(pairs.drop("one", "another"))
        meets_threshold = self._reaches(col("shared"), col("union"))
        return overlaps.filter(meets_threshold).select("node", "other")


def _get_bucket_members(sets: DataFrame) -> DataFrame:
    """Return ``bucket``, ``set_id`` and ``bucket_size`` for LSH buckets with more than one set."""
    bands = sets.select("set_id", explode("bands").alias("bucket"))
    bucket_sizes = bands.groupBy("bucket").agg(count("*").alias("bucket_size"))
    return scratch_table(
        lookup(
            bands, bucket_sizes.filter(col("bucket_size") > 1), "bucket", how="inner"
        )
    )


def _filter_multi_component_buckets(members: DataFrame) -> DataFrame:
    """Keep buckets that span multiple components, flagging members outside the largest one."""
    multi_component_buckets = (
        members.groupBy("bucket", "group")
        .count()
        .groupBy("bucket")
        .agg(
            *alias_columns(
                bucket_size=F.sum("count"),
                outsiders=F.sum("count") - F.max("count"),
                largest=F.max(struct("count", "group")).group,
            )
        )
        .filter(col("outsiders") > 0)
    )
    joined = lookup(
        members.drop("bucket_size"), multi_component_buckets, "bucket", how="inner"
    )
    return joined.withColumn("is_outsider", col("group") != col("largest"))


def _generate_tiled_pairs(members: DataFrame) -> DataFrame:
    """Pair members of different components in each bucket, tiling the join to bound task size."""

    def hash_to_block(size_col: str) -> Column:
        return pmod(xxhash64("set_id"), ceil(col(size_col) / TILE_SIDE))

    def explode_blocks(size_col: str) -> Column:
        return explode(sequence(lit(0), ceil(col(size_col) / TILE_SIDE) - 1))

    member = struct(
        ROW_KEY, "group", "n_shingles", "most_shared", "bits", "is_outsider"
    )
    left_cols = alias_columns(
        row=hash_to_block("outsiders"), column=explode_blocks("bucket_size"), one=member
    )
    right_cols = alias_columns(
        row=explode_blocks("outsiders"),
        column=hash_to_block("bucket_size"),
        another=member,
    )
    return (
        members.filter("is_outsider")
        .select("bucket", *left_cols)
        .join(members.select("bucket", *right_cols), ["bucket", "row", "column"])
        .filter("NOT another.is_outsider OR one.group > another.group")
    )
