"""Diff two versions of a corpus using only their Merkle manifests.

No document text is read, so the earlier corpus does not need to be retained. Subroots are compared first, and a
source's leaves are compared only if its subroot has changed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxtide.functions.core import clamp_non_negative, first_match, alias_columns
from rxtide.llm.manifest import Manifest
from rxtide.operators.joins import Lookup

KEY_COLUMNS = ("source", "doc_id")


def diff_manifests(earlier: Manifest, later: Manifest) -> DataFrame:
    """Return the ``change`` type and ``n_added`` and ``n_removed`` row counts per changed (``source``, ``doc_id``).

    The type is ``added``, ``removed``, or ``changed`` if rows were both added and removed. A document that moves between
    sources is removed from one and added to the other. Source and ID comparisons are null-safe, and duplicate rows are
    counted individually. Identical corpora, including two empty ones, return no rows regardless of fanout.
    """
    if tuple(earlier.fields) != tuple(later.fields):
        raise ValueError(
            f"Leaves of the fields {earlier.fields} cannot be compared with those of {later.fields}."
        )
    later_df = find_unmatched_leaves(later, earlier)
    earlier_df = find_unmatched_leaves(earlier, later)
    leaves_df = later_df.withColumn("surplus", F.lit(1)).union(
        earlier_df.withColumn("surplus", F.lit(-1))
    )
    delta = F.col("surplus")
    deltas_df = (
        leaves_df.groupBy(*KEY_COLUMNS, "digest")
        .agg(F.sum(delta).alias("surplus"))
        .filter(delta != 0)
    )
    counts = {
        "n_added": F.sum(clamp_non_negative(delta)),
        "n_removed": F.sum(clamp_non_negative(-delta)),
    }
    change_type = first_match(
        {"added": F.col("n_removed") == 0, "removed": F.col("n_added") == 0}, "changed"
    )
    return (
        deltas_df.groupBy(*KEY_COLUMNS)
        .agg(*alias_columns(counts))
        .select(*KEY_COLUMNS, change_type.alias("change"), *counts)
    )


def find_unmatched_leaves(manifest: Manifest, other: Manifest) -> DataFrame:
    """Return ``KEY_COLUMNS`` and ``digest`` for leaves whose source is missing or has a different subroot in ``other``."""
    other_subroots_df = other.sources.leaves.select("source", "digest").toDF(
        "other_source", "other_digest"
    )
    join_condition = F.col("source").eqNullSafe(F.col("other_source")) & (
        F.col("digest") == F.col("other_digest")
    )
    changed_sources = manifest.sources.leaves.join(
        other_subroots_df, join_condition, "left_anti"
    )
    changed_sources = Lookup.of(
        changed_sources.select(
            F.col("first_leaf").alias("tree_lo"), "source", "n_documents"
        ),
        ["tree_lo"],
    )
    leaves_df = changed_sources.attach(
        manifest.documents.leaves.select("tree_lo", "doc_id", "digest")
    )
    return leaves_df.filter(F.col("n_documents").isNotNull()).select(
        *KEY_COLUMNS, "digest"
    )
