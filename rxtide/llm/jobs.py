"""Corpus jobs. Each applies one operator to a full table from ``source`` and returns a narrow report DataFrame."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxtide.functions.core import first_match
from rxtide.llm import (
    bpe,
    chat,
    exact_dedup,
    fingerprints,
    infilling,
    language,
    licenses,
    near_dedup,
    packing,
    repetition,
    toxicity,
    url_filter,
)
from rxtide.llm.corpus import (
    collect_reference_rows,
    read_corpus_table,
    read_reference_table,
    read_training_labels,
    resolve_vocabulary_path,
)
from rxtide.llm.manifest import FANOUT, Manifest
from rxtide.llm.manifest_changes import diff_manifests
from rxtide.llm.sampling import SampleLimit, held_out
from rxtide.llm.url_filter import ALLOW, BLOCK, Rule
from rxtide.workspace import join_path, stage

RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)
RULE_TYPES = {"verdict": "string", "host": "string", "path": "string"}
TERM_TYPES = {"term": "string", "weight": "int"}
NOTICE_TYPES = {
    "label": "string",
    "text": "string",
    "max_edits": "int",
    "intact": "string",
}


def tokenize_documents(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip every document through BPE encoding and decoding.

    Returns one row per document with the token count, SHA-256 digests of the space-separated token IDs and the decoded
    bytes, and ``covered_chars``, the number of code points from the start of the first token to the end of the last.
    """
    codec = bpe.BytePairCodec.from_ranks(
        resolve_vocabulary_path(RANKS_FILE, tokenizer_dir)
    )
    covered_chars = F.coalesce(
        F.try_element_at("token_ends", F.lit(-1)) - F.get("token_starts", 0), F.lit(0)
    )
    return bpe.encode_and_decode(
        read_corpus_table(spark, source, "documents"), codec
    ).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded_bytes", 256).alias("decoded_sha256"),
        covered_chars.cast("bigint").alias("covered_chars"),
    )


def score_toxicity(
    spark: SparkSession,
    source: str,
    sample_rows: int = SampleLimit().rows,
    sample_bytes: int = SampleLimit().text_bytes,
) -> DataFrame:
    """Train a toxicity model on a sample of labelled documents outside the holdout set, then score every document.

    ``predicted`` is 1 for scores of at least 0.5; ``rejected`` uses the ``threshold`` calibrated for each language.
    """
    docs = read_corpus_table(spark, source, "documents")
    labels_df = read_training_labels(spark, source)
    model = toxicity.fit_toxicity(
        docs, labels_df, SampleLimit(sample_rows, sample_bytes)
    )
    scored_df = stage(
        toxicity.with_toxicity(docs, model).select(
            "doc_id", "lang", "score", "unseen_score"
        )
    )
    predicted = (F.col("score") >= toxicity.DEFAULT_THRESHOLD).cast("int")
    return toxicity.apply_thresholds(
        scored_df, toxicity.calibrate_thresholds(scored_df, labels_df)
    ).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "threshold",
        "rejected",
    )


def judge_repetition(spark: SparkSession, source: str) -> DataFrame:
    """Compute repetition metrics for each document and report whether it is kept or which rule it fails."""
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    evaluated_df = repetition.apply_repetition_rules(
        read_corpus_table(spark, source, "documents")
    )
    return evaluated_df.select(
        "doc_id", *metric_columns, "base_failed", "kept", "failed_rule"
    )


def find_near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Cluster documents with at least 75% Jaccard similarity on five-word shingles, keeping the smallest ID in each."""
    return near_dedup.find_near_duplicates(
        read_corpus_table(spark, source, "documents")
    )


def find_exact_copies(spark: SparkSession, source: str) -> DataFrame:
    """Group documents with identical text and report each text's SHA-256. The largest ID in each group is kept."""
    docs = read_corpus_table(spark, source, "documents").select("doc_id", "text")
    digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256")
    return exact_dedup.mark_exact_duplicates(docs).select(
        "doc_id", "keep_id", "group_size", "kept", digest
    )


def format_conversations(
    spark: SparkSession, source: str, learn_to_stop: bool = False
) -> DataFrame:
    """Render every conversation as ChatML, using the assistant message spans as the loss mask."""
    turns_df = read_corpus_table(spark, source, "conversations")
    return chat.format_conversations(
        turns_df, chat.build_chatml_template(learn_to_stop=learn_to_stop)
    )


def judge_urls(
    spark: SparkSession, source: str, rules: str | None = None, terms: str | None = None
) -> DataFrame:
    """Allow or block each page using the longest matching URL rule, falling back to term matching on the URL.

    ``rules`` is a CSV or Parquet table of any size with ``verdict``, ``host`` and ``path`` columns that overrides the
    five example rules. ``terms`` is a CSV or Parquet table with ``term`` and ``weight`` columns that overrides the
    built-in terms. Terms with a null weight are strict.
    """
    vocabulary = None
    if terms is not None:
        term_weights = [
            (term.lower(), weight)
            for term, weight in collect_reference_rows(spark, terms, TERM_TYPES)
            if term
        ]
        soft_terms = {
            term: weight for term, weight in term_weights if weight is not None
        }
        vocabulary = url_filter.UrlVocabulary(
            [term for term, weight in term_weights if weight is None], soft_terms
        )
    url_rules = (
        URL_RULES if rules is None else read_reference_table(spark, rules, RULE_TYPES)
    )
    evaluated_df = url_filter.judge_urls(
        read_corpus_table(spark, source, "pages"), url_rules, vocabulary
    )
    return evaluated_df.select(
        "page_id", "host", "path", "rule", "verdict", "strict_hits", "soft_hits"
    )


def pack_documents(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Compute the packing layout for 1,024-token sequences, with each document chunk's origin, CRC-32 and position."""
    codec = bpe.BytePairCodec.from_json(
        resolve_vocabulary_path(TOKENIZER_FILE, tokenizer_dir)
    )
    return packing.build_packing_layout(
        read_corpus_table(spark, source, "documents"), codec
    )


def assemble_sequences(
    spark: SparkSession,
    source: str,
    tokenizer_dir: str | None = None,
    capacity: int = packing.SEQUENCE_TOKENS,
) -> DataFrame:
    """Pack all documents into training sequences of at most ``capacity`` tokens.

    Returns each sequence's ``ids`` as little-endian 32-bit integers, and the ``doc_ids`` and ``lengths`` of its chunks.
    """
    codec = bpe.BytePairCodec.from_json(
        resolve_vocabulary_path(TOKENIZER_FILE, tokenizer_dir)
    )
    chunks_df = packing.chunk_documents(
        read_corpus_table(spark, source, "documents"), codec, capacity
    )
    return packing.assemble_packed_chunks(packing.pack(chunks_df, capacity))


def scan_licenses(
    spark: SparkSession, source: str, notices: str | None = None
) -> DataFrame:
    """Find license notices in every document.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` describe exact matches of license names. ``labels``
    and ``score`` also include exact and fuzzy matches of notice text. ``notices`` is a CSV or Parquet table with
    ``label``, ``text`` and nullable ``max_edits`` and ``intact`` columns that overrides the built-in notice texts.
    The three built-in license names are always matched exactly, so a custom notice must not duplicate one of them.
    """
    license_names, text_notices = [
        notice.text for notice in licenses.LICENSE_NAME_NOTICES
    ], licenses.LICENSE_TEXT_NOTICES
    if notices is not None:
        custom_notices = (
            licenses.Notice.as_written(*row)
            for row in collect_reference_rows(spark, notices, NOTICE_TYPES)
        )
        text_notices = tuple(dict.fromkeys(custom_notices))
    if duplicate_names := [
        notice.text for notice in text_notices if notice.text in license_names
    ]:
        raise ValueError(
            f"The names {duplicate_names} are always searched for; leave them out of the notices."
        )
    scanned_df = licenses.scan_licenses(
        read_corpus_table(spark, source, "documents"),
        licenses.LICENSE_NAME_NOTICES + text_notices,
    )
    return scanned_df.withColumn(
        "base", F.filter("matches", lambda match: match["notice"].isin(license_names))
    ).select(
        "doc_id",
        "n_words",
        F.size("base").cast("bigint").alias("n_base"),
        F.array_min("base.first_word").alias("first_word"),
        F.array_max("base.first_word").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("base.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def identify_languages(
    spark: SparkSession,
    source: str,
    sample_rows: int = language.DEFAULT_SAMPLE_LIMIT.rows,
    sample_bytes: int = language.DEFAULT_SAMPLE_LIMIT.text_bytes,
) -> DataFrame:
    """Train a classifier on a sample of documents outside the holdout set, then predict every document's language."""
    docs = read_corpus_table(spark, source, "documents")
    model = language.fit_language_model(
        docs.filter(~held_out()), SampleLimit(sample_rows, sample_bytes)
    )
    predictions_df = language.with_language(docs, model)
    return predictions_df.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def rearrange_for_infilling(
    spark: SparkSession,
    source: str,
    unit: str = infilling.LINE_PATTERN,
    percent: int = infilling.InfillingSettings.percent,
    spm_percent: int = infilling.InfillingSettings.spm_percent,
    seed: int = infilling.InfillingSettings.seed,
    with_output: bool = False,
) -> DataFrame:
    """Apply and invert fill-in-the-middle (FIM), which moves a random span of lines (or another ``unit``) to the end.

    Returns one row per document with the unit count ``n``, the form, the prefix and middle lengths, and SHA-256 digests
    of the output and the text restored from it. Set ``with_output`` to include the output text.
    """
    settings = infilling.InfillingSettings(unit, percent, spm_percent, seed)
    return infilling.with_infilling(
        read_corpus_table(spark, source, "documents"), settings
    ).select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(infilling.restored(), 256).alias("restored_sha256"),
        *(["output"] if with_output else []),
    )


def publish_manifest(
    spark: SparkSession, source: str, out_dir: str | None = None, fanout: int = FANOUT
) -> DataFrame:
    """Write the corpus Merkle manifest to ``out_dir`` and return each source's document count, subroot and root."""
    manifest = Manifest.of(read_corpus_table(spark, source, "documents"), fanout=fanout)
    manifest.write(out_dir)
    return manifest.subroots()


def verify_documents(
    spark: SparkSession, source: str, manifest_dir: str | None = None
) -> DataFrame:
    """Return mismatches between the documents and their published manifest. An unchanged corpus returns no rows.

    The manifest is read from ``manifest_dir``, which defaults to ``<source>/manifest``. ``finding`` is ``missing`` or
    ``changed`` for leaves that fail verification, and ``unlisted`` for rows with no matching leaf.
    """
    docs = read_corpus_table(spark, source, "documents")
    manifest = Manifest.read(spark, manifest_dir or join_path(source, "manifest"))
    finding = first_match({"missing": F.col("found_leaf").isNull()}, "changed").alias(
        "finding"
    )
    failed_df = (
        manifest.verify(docs)
        .filter(~F.col("verified"))
        .select("doc_id", "leaf", finding)
    )
    return failed_df.union(
        manifest.unlisted(docs).withColumn("finding", F.lit("unlisted"))
    )


def compare_manifests(
    spark: SparkSession, source: str, earlier: str | None = None
) -> DataFrame:
    """List documents added, removed or changed between two published manifests, without reading any document text.

    ``source`` is the directory of the later manifest, and ``earlier`` is the directory of the baseline manifest.
    """
    if earlier is None:
        raise ValueError("Name the folder of the earlier manifest.")
    return diff_manifests(Manifest.read(spark, earlier), Manifest.read(spark, source))


def fingerprint_documents(
    spark: SparkSession,
    source: str,
    bins: int = fingerprints.Fingerprinter.bins,
    bits: int = fingerprints.Fingerprinter.bits,
) -> DataFrame:
    """Compute a fingerprint of ``bins * bits`` bits for each document, for later similarity comparisons."""
    docs = read_corpus_table(spark, source, "documents")
    fingerprinter = fingerprints.Fingerprinter(bins, bits)
    return fingerprints.with_fingerprint(docs, fingerprinter).select(
        "doc_id", "fingerprint"
    )
