"""A Merkle manifest of a corpus: a root hash that covers every row, with a short inclusion proof per row.

Each source has a tree over its rows, ordered by ID. The roots of those trees, the *subroots*, are the leaves of a
top-level tree, ordered by source. Changing one source therefore leaves all other subroots unchanged. Text is hashed
map-side, so only digests are shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxtide.functions.core import alias_columns, fill_null
from rxtide.llm.hash_trees import Forest, fold, hash_digests
from rxtide.llm.salting import compute_group_sizes, salted_join
from rxtide.operators.joins import Lookup
from rxtide.operators.ordering import with_row_number
from rxtide.sources.reports import read_report, write_report
from rxtide.workspace import materialize, create_literal_df, stage

HASHED_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FANOUT = 3
# Conservative size estimate for a hex-encoded digest, including array and struct overhead.
DIGEST_BYTES = 160
SUMMARY_TYPES = {
    "root": "string",
    "fields": "array<string>",
    "n_sources": "bigint",
    "fanout": "int",
    "document_height": "int",
    "source_height": "int",
}


@dataclass(frozen=True, eq=False)
class Manifest:
    """Per-source trees over ``documents`` and a top-level tree over ``sources``. ``root`` is None for an empty corpus."""

    documents: Forest
    sources: Forest
    root: str | None
    fields: Sequence[str]
    n_sources: int

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        fields: Sequence[str] = HASHED_FIELDS,
        fanout: int = FANOUT,
    ) -> "Manifest":
        """Build a manifest with one leaf per row, the ``leaf_digest`` of its ``fields``. Other columns are ignored.

        Sources are sorted by UTF-8 bytes, and null sources and IDs sort first. Ties on source and ID are broken by
        digest, and duplicate rows produce duplicate leaves.
        """
        hashed_df = stage(
            _hash_documents(docs, fields).withColumn(
                "serial", F.monotonically_increasing_id()
            )
        )
        ranked_df = _rank_leaves(hashed_df, "source_key", "doc_id", "digest", "serial")
        tree_bounds = ranked_df.groupBy("source_key").agg(
            F.min("lo").alias("tree_lo"), F.max("hi").alias("tree_hi")
        )
        tree_bounds = Lookup.of(tree_bounds, ["source_key"])
        documents = Forest.grow(
            stage(tree_bounds.attach(ranked_df).drop("source_key", "serial")), fanout
        )

        n_sources = tree_bounds.table.count()
        first_leaf = F.col("tree_lo")
        source_columns = {
            "source": F.when(
                F.col("source_key") != "", F.substr("source_key", F.lit(2))
            ),
            "first_leaf": first_leaf,
            "n_documents": F.col("tree_hi") - first_leaf,
            "tree_lo": F.lit(0).cast("bigint"),
            "tree_hi": F.lit(n_sources).cast("bigint"),
        }
        subroots_df = (
            documents.roots()
            .join(tree_bounds.table, ["tree_lo", "tree_hi"])
            .select("digest", *alias_columns(source_columns))
        )
        sources = Forest.grow(stage(_rank_leaves(subroots_df, "first_leaf")), fanout)
        root_row = sources.roots().first()
        return cls(
            documents, sources, root_row and root_row.digest, tuple(fields), n_sources
        )

    @classmethod
    def read(cls, spark: SparkSession, manifest_dir: str) -> "Manifest":
        """Read the manifest most recently written to ``manifest_dir``."""
        summary = read_report(spark, manifest_dir, "manifest").first()

        def read_forest(name: str) -> Forest:
            tables = (
                read_report(spark, manifest_dir, f"{name}_{table}")
                for table in ("leaves", "parents")
            )
            return Forest(*tables, summary.fanout, summary[f"{name}_height"])

        return cls(
            read_forest("document"),
            read_forest("source"),
            summary.root,
            tuple(summary.fields),
            summary.n_sources,
        )

    def write(self, manifest_dir: str | None) -> None:
        """Write the trees as Parquet, atomically replacing any existing manifest."""
        spark = self.documents.leaves.sparkSession
        forests = {"document": self.documents, "source": self.sources}
        shape = (self.documents.fanout, self.documents.height, self.sources.height)
        tables = {
            "manifest": create_literal_df(
                spark, [(self.root, self.fields, self.n_sources, *shape)], SUMMARY_TYPES
            )
        }
        for name, forest in forests.items():
            tables |= {
                f"{name}_leaves": forest.leaves,
                f"{name}_parents": forest.parents,
            }
        write_report(spark, manifest_dir, tables, "parquet")

    def subroots(self) -> DataFrame:
        """Return one row per ``source`` with ``n_documents``, its ``subroot`` and the manifest ``root``."""
        return self.sources.leaves.select(
            "source", "n_documents", F.col("digest").alias("subroot"), self._root()
        )

    def proofs(self) -> DataFrame:
        """Return each leaf's ``doc_id``, ``leaf``, ``subroot``, ``root`` and the ``proof`` that ``fold`` hashes to the root."""
        return self._with_proofs(self.documents.leaves).select(
            "doc_id", "leaf", "subroot", "root", "proof"
        )

    def verify(self, docs: DataFrame) -> DataFrame:
        """Verify a later copy of the corpus against the manifest, returning ``proofs`` with a result for each leaf.

        ``found_leaf`` is the digest of the current row with the leaf's ID, and ``folded_root`` is the root recomputed
        from that digest and the proof; both are null if the row is missing. A leaf is ``verified`` if the recomputed
        root matches. ID matching is null-safe. If several rows share an ID, an unchanged row is preferred, falling
        back to the row with the smallest digest.
        """
        id_key = _encode_field("doc_id").alias("id_key")
        leaves_df = self.documents.leaves.select("*", id_key)
        hashed_df = _hash_documents(docs, self.fields).select(id_key, "digest")
        has_multiple_digests = F.min("digest") < F.max("digest")
        digests_df = materialize(
            hashed_df.groupBy("id_key").agg(
                F.min("digest").alias("found_leaf"),
                has_multiple_digests.alias("shared"),
            )
        )
        matched_df = _salted_left_join(
            leaves_df, digests_df.drop("shared"), "id_key", leaves_df
        )
        if not digests_df.filter("shared").isEmpty():
            distinct_digests_df = (
                hashed_df.select("digest")
                .distinct()
                .withColumn("unchanged", F.col("digest"))
            )
            matched_df = _salted_left_join(
                matched_df, distinct_digests_df, "digest", leaves_df
            )
            matched_df = matched_df.withColumn(
                "found_leaf", F.coalesce("unchanged", "found_leaf")
            )
        proofs_df = self._with_proofs(matched_df, "found_leaf").withColumn(
            "folded_root", fold("found_leaf", "proof")
        )
        verified = F.col("folded_root").eqNullSafe(F.col("root")).alias("verified")
        return proofs_df.select(
            "doc_id",
            "leaf",
            "subroot",
            "root",
            "proof",
            "found_leaf",
            "folded_root",
            verified,
        )

    def unlisted(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``leaf`` for distinct rows absent from the manifest, i.e. added or changed rows."""
        hashed_df = (
            _hash_documents(docs, self.fields).select("doc_id", "digest").distinct()
        )
        unmatched_df = hashed_df.join(
            self.documents.leaves.select("digest").distinct(), "digest", "left_anti"
        )
        return unmatched_df.select("doc_id", F.col("digest").alias("leaf"))

    def _with_proofs(
        self, leaves_df: DataFrame, *passthrough_columns: str
    ) -> DataFrame:
        """Add proofs by concatenating leaf-to-subroot and subroot-to-root paths. The latter's size is known up front."""
        source_paths = self.sources.with_paths(
            self.sources.leaves.select("first_leaf", "digest", "lo", "tree_lo")
        )
        source_paths = materialize(
            source_paths.select("first_leaf", "digest", "path").toDF(
                "tree_lo", "subroot", "upper_path"
            )
        )
        source_paths = Lookup(
            source_paths,
            ["tree_lo"],
            self.n_sources * self.sources.height * self.sources.fanout * DIGEST_BYTES,
        )
        document_paths = self.documents.with_paths(
            leaves_df.select("doc_id", "digest", "lo", "tree_lo", *passthrough_columns)
        )
        proof_columns = {
            "leaf": F.col("digest"),
            "proof": F.concat("path", "upper_path"),
            "root": self._root(),
        }
        return source_paths.attach(document_paths).withColumns(proof_columns)

    def _root(self) -> Column:
        return F.lit(self.root).cast("string").alias("root")


def leaf_digest(fields: Sequence[str] = HASHED_FIELDS) -> Column:
    """Return the SHA-256 of a row's fields, encoded unambiguously as ``<UTF-8 byte length>:<value>`` or ``-`` for null."""
    return hash_digests(F.array(*map(_encode_field, fields)))


def _encode_field(name: str) -> Column:
    value = F.col(name).cast("string")
    return fill_null(
        F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), "-"
    )


def _hash_documents(docs: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Compute each row's digest and ``source_key``, a null-safe join key that preserves the source sort order."""
    source_key = fill_null(F.concat(F.lit("+"), F.col("source").cast("string")), "")
    return docs.select(
        "doc_id", source_key.alias("source_key"), leaf_digest(fields).alias("digest")
    )


def _rank_leaves(leaves_df: DataFrame, *order_by: str) -> DataFrame:
    return with_row_number(leaves_df, order_by, "hi").withColumn("lo", F.col("hi") - 1)


def _salted_left_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, leaves_df: DataFrame
) -> DataFrame:
    """Left-join ``df`` to a lookup table with one row per key, salting by the key frequencies in ``leaves_df``."""
    return salted_join(
        df,
        lookup_df,
        join_key,
        spread_by="lo",
        sizes=compute_group_sizes(leaves_df, join_key),
        how="left",
    )
