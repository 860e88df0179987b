"""Entry points that run each corpus operator on the full tables under a root directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    octet_length,
    sha2,
    size,
    transform,
)

from shiftguard.llm.byte_pairs import BytePairCodec
from shiftguard.llm.decontamination import mark_contaminated
from shiftguard.llm.divergence import audit_sources
from shiftguard.llm.exact_copies import mark_exact_copies
from shiftguard.llm.fingerprints import with_fingerprints
from shiftguard.llm.language import fit_language_crf, identify_languages
from shiftguard.llm.near_copies import near_duplicate_components
from shiftguard.llm.quality import fit_quality_model, score_quality
from shiftguard.llm.repeats import remove_repeated_substrings
from shiftguard.llm.secret_scan import (
    LEARNED,
    PATTERNS,
    find_secrets,
    extract_labelled_tokens,
    learn_formats,
)
from shiftguard.llm.token_counts import TokenCounter
from shiftguard.llm.vector_codes import VectorForest, with_group_errors
from shiftguard.llm.vocabularies import vocabulary_path
from shiftguard.runtime import ensure_min_partitions
from shiftguard.sources.tables import get_table_location

COUNTING_VOCABULARY = "byte_bpe_50k.json"
ENCODING_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
CONTEXT_TOKENS = 1024

EXACT_COPY_GROUPS_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

NEAR_COPY_GROUPS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * n >= 80 * (a.n_shingles + b.n_shingles - n)
), reached(doc_id, target) AS (
    SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, other FROM reached JOIN links ON one = target
)
SELECT doc_id, n_shingles, min(target) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""

SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), tokens AS MATERIALIZED (
    SELECT doc, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs
), kept AS (
    SELECT lang, term, count(*) AS n_lang FROM tokens GROUP BY ALL HAVING count(DISTINCT doc) >= 3
), sources AS (
    SELECT DISTINCT lang, source FROM docs
), uses AS (
    SELECT lang, source, term, count(*) AS n FROM tokens GROUP BY ALL
), shares AS MATERIALIZED (
    SELECT lang, source, term, n,
           1 + 1000000000::HUGEINT * (coalesce(n, 0) + 1) // sum(coalesce(n, 0) + 1) OVER own AS p,
           1 + 1000000000::HUGEINT * (n_lang + 1) // sum(n_lang + 1) OVER own AS q
    FROM sources JOIN kept USING (lang) LEFT JOIN uses USING (lang, source, term)
    WINDOW own AS (PARTITION BY lang, source)
), sums AS (
    SELECT lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // b.p) AS value
    FROM shares a JOIN shares b USING (lang, term) GROUP BY ALL
), pairs AS (
    SELECT lang, a.source, b.source AS item FROM sources a JOIN sources b USING (lang) WHERE a.source <> b.source
), items AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM pairs LEFT JOIN sums USING (lang, source, item)
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INTEGER AS rank
FROM items QUALIFY part = 'pair' OR rank <= 200
"""


def read_corpus_table(
    spark: SparkSession, root: str, name: str = "documents"
) -> DataFrame:
    """Read the table ``<name>.parquet`` under ``root``."""
    return get_table_location(spark, root, name).read_table()


def _in_fold(fold: int, n_folds: int) -> Column:
    """Test whether the CRC32 of ``doc_id`` assigns a row to ``fold``; rows with a null id belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the corpus; ``held_out`` flags the rest."""
    docs = read_corpus_table(spark, sf_dir)
    held_out = _in_fold(2, 4)
    predictions = identify_languages(docs, fit_language_crf(docs.filter(~held_out)))
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        size("spans").alias("n_spans"),
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label from a model trained on 80% of the corpus."""
    docs = read_corpus_table(spark, sf_dir)
    held_out = _in_fold(0, 5)
    model = fit_quality_model(
        docs.filter(~held_out),
        read_corpus_table(spark, sf_dir, "labels").filter(~held_out),
    )
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def near_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and near-duplicate group at a Jaccard threshold of 0.8."""
    return near_duplicate_components(read_corpus_table(spark, sf_dir))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-document statistics on removing 50-byte substrings that also occur in an earlier document."""
    return remove_repeated_substrings(read_corpus_table(spark, sf_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that overlap the benchmark, and count the benchmark items that each one matches."""
    flagged = mark_contaminated(
        read_corpus_table(spark, sf_dir), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return flagged.select("doc_id", "contaminated", "n_items")


def document_token_counts(
    spark: SparkSession, sf_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 1,024-token context window."""
    counter = TokenCounter.load(
        spark, vocabulary_path(COUNTING_VOCABULARY, tokenizer_dir)
    )
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    counts = ensure_min_partitions(read_corpus_table(spark, sf_dir)).select(
        "doc_id", n_bytes.alias("n_bytes"), counter.count("text").alias("n_tokens")
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def exact_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return, per document, the id kept from its exact-duplicate group, the group size and the text's digest."""
    docs = read_corpus_table(spark, sf_dir).withColumn(
        "text_sha256", sha2(coalesce("text", lit("")), 256)
    )
    flagged = mark_exact_copies(docs, ["doc_id", "text_sha256"])
    return flagged.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def token_round_trip(
    spark: SparkSession, sf_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and of the decoded bytes."""
    codec = BytePairCodec.load(
        spark, vocabulary_path(ENCODING_VOCABULARY, tokenizer_dir)
    )
    docs = ensure_min_partitions(read_corpus_table(spark, sf_dir))
    encoded = docs.select("doc_id", codec.round_trip("text", packed=True).alias("trip"))
    return encoded.select(
        "doc_id",
        (length("trip.ids") / 4).cast("long").alias("n_tokens"),
        sha2("trip.ids", 256).alias("ids_sha256"),
        sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Locate the secrets in each document as ``kind:start:end`` spans; the secret values aren't returned.

    Additional formats are learned from the fixed patterns' matches in the corpus. The per-kind counts and
    ``base_sha256`` cover only fixed-pattern spans, so they don't depend on the learned formats. A span covers the
    full match, so the span of an assignment starts at its keyword.
    """
    docs = read_corpus_table(spark, sf_dir)
    scanned = docs.select(
        "doc_id",
        find_secrets("text", learn_formats(extract_labelled_tokens(docs))).alias(
            "found"
        ),
    )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda finding: finding.kind.isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings,
            lambda finding: concat_ws(
                ":", finding.kind, finding.match_start, finding.end
            ),
        )
        return array_join(spans, ",")

    return scanned.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        sha2(format_spans(filter_by_kind(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("found")).alias("spans"),
        size(filter_by_kind(LEARNED)).cast("long").alias("n_learned"),
    )


def source_divergence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each source's term divergence from same-language sources, and its 200 most overrepresented terms."""
    return audit_sources(read_corpus_table(spark, sf_dir))


def compressed_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quantize each embedding to an eight-part code, and report the reconstruction error per vector and per label."""
    forest = VectorForest.build(
        read_corpus_table(spark, sf_dir, "embeddings"), keep=["label"]
    )
    codebooks = forest.fit()
    return with_group_errors(forest.encode(codebooks), "label", "label_error").select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(codebooks.digest).alias("codebooks_sha256"),
    )


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a 128-byte fingerprint per document, for estimating the similarity of any two documents."""
    return with_fingerprints(read_corpus_table(spark, sf_dir)).select(
        "doc_id", "fingerprint"
    )
