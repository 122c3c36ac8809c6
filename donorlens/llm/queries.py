"""Production configurations of the corpus operators, each taking a Spark session and a data directory.

The directory contains the ``documents``, ``labels``, ``embeddings`` and ``pages`` tables as ``NAME.parquet``.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from donorlens.llm.embedding_dedup import group_similar_vectors
from donorlens.llm.exact_dedup import DuplicateIndex
from donorlens.llm.expressions import select_id_and_text
from donorlens.llm.mixing import MixtureLevel, MixtureConfig, plan_mixture
from donorlens.llm.near_dedup import group_near_duplicates
from donorlens.llm.packing import plan_batches
from donorlens.llm.pii import pseudonymize
from donorlens.llm.secret_scan import KNOWN_SECRET_PATTERNS, find_secrets
from donorlens.llm.sharding import ShardTree, assign_shards, with_slots
from donorlens.llm.tokens import Tokenizer
from donorlens.llm.toxicity import ClassifierChain, score_documents, train_chain
from donorlens.llm.warc import extract_captured_pages, read_chunks, write_archives
from donorlens.sources.scratch import create_scratch_dir

SHARDS = 40
ROW_OVERHEAD_BYTES = 16
REJECTED_CATEGORIES = ("toxic",)
# Spark config key for the surrogate secret. Spark redacts settings with "secret" in their name.
SECRET_CONF_KEY = "spark.donorlens.surrogate.secret"
_PUBLIC_SECRET = "for trials only"

MIXTURE = MixtureConfig(
    levels=(
        MixtureLevel(
            """CASE WHEN source IN ('src1', 'src2', 'src3') THEN 'science'
                    WHEN source IN ('src4', 'src5', 'src6', 'src7') THEN 'books'
                    WHEN source IN ('src8', 'src9', 'src10', 'src11') THEN 'news'
                    ELSE 'web' END""",
            {"web": 0.45, "books": 0.2, "science": 0.2, "news": 0.15},
        ),
        MixtureLevel(
            "lang", {"en": 0.55, "de": 0.15, "es": 0.15, "fr": 0.15}, default=0.02
        ),
        MixtureLevel("source"),
    ),
    share=0.75,
    max_epochs=2,
)


def read_corpus_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def train_toxicity_chain(spark: SparkSession, data_dir: str) -> ClassifierChain:
    """Train a classifier chain on the labelled documents to predict spam first, then toxicity."""
    labels_df = read_corpus_table(spark, data_dir, "labels").withColumn(
        "spam", 1 - F.col("quality")
    )
    return train_chain(read_corpus_table(spark, data_dir), labels_df, ["spam", "toxic"])


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards in four regions, and report their shard after adding a fifth, one-shard region."""
    sized_df = select_id_and_text(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        (F.octet_length("text").cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    scaled_out_df = assign_shards(
        sized_df, ShardTree.even(SHARDS + 1)
    ).withColumnRenamed("shard", "grown_shard")
    sharded_df = with_slots(assign_shards(scaled_out_df, ShardTree.even(SHARDS)))
    return sharded_df.select(
        *sized_df.columns, "shard", "slot", "grown_shard", "region", "rack"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, for each document, the id retained from its exact-duplicate group and the size of that group."""
    index = DuplicateIndex(spark, create_scratch_dir(spark))
    index.ingest(f"{data_dir}/documents.parquet")
    return index.decisions().drop("locator")


EXACT_DUPLICATES_SQL = """
    WITH texts AS (
        SELECT doc_id,
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
        FROM documents)
    SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
        row_number() OVER (copies ORDER BY doc_id DESC NULLS LAST) = 1 AS kept, sha256(text) AS text_sha256
    FROM texts WINDOW copies AS (PARTITION BY text)"""


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's group and its count of same-label neighbours with cosine similarity of at least 0.93."""
    return group_similar_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using a 75% similarity threshold on five-word shingles."""
    return group_near_duplicates(read_corpus_table(spark, data_dir))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sequences of up to 2,048 tokens, each with its length bucket and batch position."""
    return plan_batches(read_corpus_table(spark, data_dir), Tokenizer.load())


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document match counts and a span digest for known patterns, plus all spans as ``kind:start:end``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return find_secrets(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in KNOWN_SECRET_PATTERNS
        ],
        F.sha2(format_spans(filter_spans(*KNOWN_SECRET_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's spam and toxicity probabilities, and whether it is rejected as toxic."""
    chain = train_toxicity_chain(spark, data_dir)
    return score_documents(
        read_corpus_table(spark, data_dir), chain, REJECTED_CATEGORIES
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in each document with surrogates and count the replacements.

    Set ``spark.donorlens.surrogate.secret``; without it, anyone can verify a guess at a surrogate's original value.
    """
    docs_df = read_corpus_table(spark, data_dir).select("doc_id", "text")
    pseudonymized_df = pseudonymize(
        docs_df, spark.conf.get(SECRET_CONF_KEY, _PUBLIC_SECRET)
    )
    return pseudonymized_df.select(
        "doc_id", "text", F.size("replaced").cast("long").alias("n_replaced")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives with payload deduplication, then read back the captured pages."""
    pages_df = read_corpus_table(spark, data_dir, "pages")
    return extract_captured_pages(
        read_chunks(
            write_archives(pages_df, create_scratch_dir(spark), datetime.now(UTC))
        )
    )


ARCHIVED_PAGES_SQL = """
    WITH payloads AS (SELECT page_id, coalesce(html, '') AS html FROM pages),
    linked AS (
        SELECT *, CASE WHEN strlen(html) >= 1000 THEN nullif(max(page_id) OVER copies, page_id) END AS refers_to
        FROM payloads WINDOW copies AS (PARTITION BY html))
    SELECT page_id, strlen(html) AS payload_bytes, sha1(html) AS payload_digest,
        CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
    FROM linked"""


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a sample of 75% of the corpus tokens that matches the target domain, language and source weights."""
    samples_df = plan_mixture(
        read_corpus_table(spark, data_dir), MIXTURE, Tokenizer.load().count("text")
    )
    level_cols = [
        F.col("leaf")[depth].alias(name)
        for depth, name in enumerate(("domain", "lang", "source"))
    ]
    return samples_df.select(
        "doc_id", *level_cols, "epoch", "n_tokens", "position", "tokens_taken", "budget"
    )
