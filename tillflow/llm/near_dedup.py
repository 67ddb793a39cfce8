"""Cluster near-duplicate documents using Order MinHash and banded alignment.

Texts with a matching sketch vector share an LSH *bucket*. Two texts in a bucket are linked if their
k-mer sequences meet the edit similarity threshold, and each connected component forms a cluster.

Few pairs are aligned, without losing any link within a bucket. Texts with identical words are
deduplicated first. Each bucket's members are aligned with its most central member, the *head*, which
resolves most buckets, even very large groups of near duplicates. Texts in unresolved buckets are
rebucketed by their rarest k-mers, at least one of which any two similar texts must share. This
separates texts that only share a passage, and splits outliers from a group. The new buckets are
compared against their head and a few sampled pivots. Only texts that remain outside the head's
cluster are then aligned with every other member of their bucket.
"""

from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.llm.alignment import meets_similarity_threshold
from tillflow.llm.batches import iter_texts, limit_arrow_batch_size
from tillflow.llm.components import find_connected_components, map_nodes_to_roots
from tillflow.llm.corpus import row_key, unique_column_name
from tillflow.llm.order_minhash import OrderMinHash, with_occurrences
from tillflow.operators.skew import with_group_aggregates
from tillflow.scratch import materialize, materialize_with_cleanup

_TEXT_COLUMNS = ("text_id", "label", "length", "company")

_N_SAMPLED_PIVOTS = 8

# A pivot's text is replicated at most once per this many bucket members.
_MEMBERS_PER_REPLICA = 32


def find_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, sketcher: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Assign each row of ``docs`` (doc_id, text) to a cluster of near duplicates.

    The result has ``doc_id``, ``class_id`` (the smallest id in the cluster), ``class_size`` (its row
    count) and ``is_representative`` (whether this is the document with that id).

    Texts are compared in full. A text with no words matches only identical text, and null is treated
    as empty. Null ids sort last, so ``class_id`` is null only if no member has an id. Duplicate rows
    each produce an output row, empty input returns no rows, and other columns are ignored.
    """
    return _find_clusters(docs, threshold, sketcher).select(
        F.col("row.id").alias("doc_id"),
        F.col("first.id").alias("class_id"),
        "class_size",
        (F.col("row") == F.col("first")).alias("is_representative"),
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, sketcher: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Keep one row of ``docs`` per ``find_near_duplicates`` cluster, preserving all columns."""
    key = unique_column_name(docs, "row")
    representatives = (
        _find_clusters(docs, threshold, sketcher)
        .select(F.col("first").alias(key))
        .distinct()
    )
    representative_docs = docs.withColumn(key, row_key()).join(
        materialize(representatives, "representatives"), key, "semi"
    )
    return representative_docs.dropDuplicates([key]).drop(key)


def _find_clusters(
    docs: DataFrame, threshold: float, sketcher: OrderMinHash
) -> DataFrame:
    """Return each ``row`` with its cluster's ``first`` row and row count (``class_size``)."""
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    with limit_arrow_batch_size(docs.sparkSession):
        labels = materialize_with_cleanup(
            docs.sparkSession,
            lambda: _assign_cluster_labels(docs, threshold, sketcher),
            "labels",
        )
    return with_group_aggregates(
        labels, "label", "number", first=F.min("row"), class_size=F.count("*")
    )


def _assign_cluster_labels(
    docs: DataFrame, threshold: float, sketcher: OrderMinHash
) -> DataFrame:
    """Assign each ``row`` a surrogate id (``number``) and a cluster ``label``."""
    keyed_docs = docs.select(row_key(), "text")
    # Hashing a bigint is one-to-one, so these ids are both unique and randomly ordered.
    surrogate_id = F.xxhash64(F.monotonically_increasing_id())
    sketched = keyed_docs.select(
        "row", _compute_sketch("text", sketcher).alias("sketch")
    )
    sketches = materialize(
        sketched.select("row", "sketch.*", surrogate_id.alias("number")), "sketches"
    )

    label_mappings = _CandidateClusterer(
        _candidates(keyed_docs, sketches), threshold, sketcher
    ).merges()
    digests = sketches.select("row", "digest", "number")
    initial_labels = with_group_aggregates(
        digests, "digest", "number", label=F.min("number")
    )
    return reduce(
        lambda df, roots: map_nodes_to_roots(df, "label", roots),
        label_mappings,
        initial_labels.drop("digest"),
    )


def _candidates(keyed_docs: DataFrame, sketches: DataFrame) -> DataFrame:
    """Return one row per distinct text that shares a bucket with another text.

    ``company`` is the total size of a text's shared buckets and serves as its centrality score.
    """
    first_copy = F.min(
        F.struct(F.col("number").alias("text_id"), "row", "length", "buckets")
    )
    texts = materialize(
        sketches.groupBy("digest").agg(first_copy.alias("copy")).select("copy.*"),
        "texts",
    )
    entries = texts.select("text_id", F.explode("buckets").alias("bucket"))
    collisions = with_group_aggregates(
        entries, "bucket", "text_id", F.col("size") > 1, size=F.count("*")
    )
    bucketed = collisions.groupBy("text_id").agg(
        F.collect_list("bucket").alias("buckets"), F.sum("size").alias("company")
    )
    candidate_metadata = materialize(
        bucketed.join(texts.drop("buckets"), "text_id"), "wanted"
    )
    return materialize(
        keyed_docs.join(candidate_metadata, "row").dropDuplicates(["row"]).drop("row"),
        "candidates",
    )


class _CandidateClusterer:
    """Cluster candidate texts. A text's ``label`` identifies its current cluster."""

    def __init__(self, candidates: DataFrame, threshold: float, sketcher: OrderMinHash):
        self._candidates = candidates
        self._threshold = threshold
        self._sketcher = sketcher
        self._texts = candidates.select("text_id", "text")
        self._merges: list[DataFrame] = []

    def merges(self) -> list[DataFrame]:
        """Return the label mapping from each pass, to be applied in order."""
        entries = self._candidates.withColumns(
            {
                "label": F.col("text_id"),
                "reach": F.col("length"),
                "bucket": F.explode("buckets"),
            }
        )
        is_head = F.col("text_id") == F.col("head")
        members = self._compare(_find_unresolved_buckets(entries), is_head)
        rebucketed = self._by_rarest_kmers(_find_unresolved_buckets(members))
        is_sampled = F.pmod(F.xxhash64("text_id", "bucket"), "size") < _N_SAMPLED_PIVOTS
        members = self._compare(
            _find_unresolved_buckets(rebucketed), is_head | is_sampled
        )
        self._compare(
            _find_unresolved_buckets(members), F.col("label") != F.col("head_label")
        )
        return self._merges

    def _compare(self, members: DataFrame, is_pivot: Column) -> DataFrame:
        """Align members with their buckets' pivots and return the non-pivots with updated labels."""
        roots = find_connected_components(
            self._links(_build_pivot_pairs(members, is_pivot, self._threshold))
        )
        self._merges.append(roots)
        return map_nodes_to_roots(members.filter(~is_pivot), "label", roots)

    def _links(self, pairs: DataFrame) -> DataFrame:
        """Return the label pairs (left, right) whose texts meet the similarity threshold."""
        pivots = self._texts.toDF("pivot_id", "pivot_text")
        salted_pivots = (
            pairs.select("pivot_id", "salt").distinct().join(pivots, "pivot_id")
        )
        text_pairs = pairs.join(self._texts, "text_id").join(
            salted_pivots, ["pivot_id", "salt"]
        )
        return text_pairs.filter(
            _is_similar_by_alignment(
                "pivot_text", "text", self._threshold, self._sketcher
            )
        )

    def _by_rarest_kmers(self, members: DataFrame) -> DataFrame:
        """Rebucket texts by prefix filtering. K-mers found in the same set of texts form one bucket.

        A text's k-mers that also occur in other clusters are ordered rarest first. Its ``reach`` in a
        bucket is the number of k-mers from that bucket onward, which is an upper bound on its overlap
        with any text whose first shared bucket is that one.
        """
        texts = members.select(*_TEXT_COLUMNS).distinct()
        with_kmers = texts.join(self._texts, "text_id").withColumn(
            "kmers", _extract_kmers("text", self._sketcher)
        )
        postings = with_kmers.select(
            "text_id", "label", F.explode_outer("kmers").alias("kmer")
        )
        aggregates = {
            "mixed": _has_multiple_labels(),
            "holders": F.count("*"),
            "bucket": F.bit_xor("text_id"),
        }
        shared_kmers = with_group_aggregates(
            postings, "kmer", "text_id", F.col("mixed"), **aggregates
        )
        frequency_window = Window.partitionBy("text_id").orderBy(
            F.desc("holders"), "bucket"
        )
        kmer_counts = shared_kmers.groupBy("text_id", "holders", "bucket").count()
        overlap_bounds = kmer_counts.withColumn(
            "reach", F.sum("count").over(frequency_window)
        ).join(texts, "text_id")
        prefixes = overlap_bounds.filter(
            _has_enough_matches(F.col("reach"), F.col("length"), self._threshold)
        )
        return materialize(prefixes, "prefixes")


def _has_multiple_labels() -> Column:
    return F.min("label") != F.max("label")


def _has_enough_matches(matches: Column, length: Column, threshold: float) -> Column:
    return matches + 1e-6 >= threshold * length


def _find_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple clusters, with each bucket's size and head."""
    centrality_key = F.struct("company", "text_id", "label")
    aggregates = {
        "mixed": _has_multiple_labels(),
        "size": F.count("*"),
        "head": F.max(centrality_key)["text_id"],
        "head_label": F.max(centrality_key)["label"],
    }
    projected = members.select("bucket", "reach", *_TEXT_COLUMNS)
    return materialize(
        with_group_aggregates(
            projected, "bucket", "text_id", F.col("mixed"), **aggregates
        ),
        "members",
    )


def _n_salts(size: Column) -> Column:
    """Return a bucket's salt count. Members per salt and pivot replicas both grow as O(sqrt(size))."""
    return F.ceil(size / F.greatest(F.sqrt(size), F.lit(_MEMBERS_PER_REPLICA)))


def _build_pivot_pairs(
    members: DataFrame, is_pivot: Column, threshold: float
) -> DataFrame:
    """Pair members with pivots from other clusters, pruning by length and overlap bounds."""
    n_salts = _n_salts(F.col("size"))
    replicated = members.filter(is_pivot).withColumn(
        "part", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    pivots = replicated.selectExpr(
        "bucket",
        "part",
        "text_id pivot_id",
        "label left",
        "reach pivot_reach",
        "length pivot_length",
    )
    joined = members.withColumn("part", F.pmod("text_id", n_salts)).join(
        pivots, ["bucket", "part"]
    )
    is_new = (joined.left != joined.label) & (
        ~is_pivot | (joined.pivot_id < joined.text_id)
    )
    can_match = _has_enough_matches(
        F.least("reach", "pivot_reach"), F.greatest("length", "pivot_length"), threshold
    )
    pairs = joined.filter(is_new & can_match).groupBy(
        "pivot_id", "text_id", "left", joined.label.alias("right")
    )
    salt = F.pmod("text_id", _n_salts(F.max("size")))
    return materialize(pairs.agg(salt.alias("salt")), "pairs")


def _compute_sketch(text_col: str, sketcher: OrderMinHash) -> Column:
    @F.arrow_udf("digest binary, length bigint, buckets array<bigint>")
    def sketch_udf(texts: pa.Array) -> pa.Array:
        sequences = map(sketcher.kmers, iter_texts(texts))
        return pa.array(
            [
                (xxhash.xxh3_128_digest(kmers), len(kmers), sketcher.vectors(kmers))
                for kmers in sequences
            ],
            pa.struct(
                {
                    "digest": pa.binary(),
                    "length": pa.int64(),
                    "buckets": pa.list_(pa.int64()),
                }
            ),
        )

    return sketch_udf(text_col)


def _extract_kmers(text_col: str, sketcher: OrderMinHash) -> Column:
    @F.arrow_udf("array<bigint>")
    def extract_kmers_udf(texts: pa.Array) -> pa.Array:
        occurrence_hashes = map(
            with_occurrences, map(sketcher.kmers, iter_texts(texts))
        )
        return pa.array(
            [hashes.view(np.int64) for hashes in occurrence_hashes],
            pa.list_(pa.int64()),
        )

    return extract_kmers_udf(text_col)


def _is_similar_by_alignment(
    left_col: str, right_col: str, threshold: float, sketcher: OrderMinHash
) -> Column:
    @F.arrow_udf("boolean")
    def is_similar_udf(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        # Pairs with the same pivot arrive consecutively, so a small cache is enough.
        get_kmers = lru_cache(maxsize=2)(sketcher.kmers)
        pairs = zip(
            map(get_kmers, iter_texts(left_texts)),
            map(get_kmers, iter_texts(right_texts)),
        )
        return pa.array(
            [meets_similarity_threshold(*pair, threshold) for pair in pairs], pa.bool_()
        )

    return is_similar_udf(left_col, right_col)
