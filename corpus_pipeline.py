"""Build a training batch plan from raw documents: toxicity filtering, deduplication, source mixing and packing.

Every stage except the last preserves the input schema, including extra columns, and empty input yields empty output.
Texts are not truncated. Null and empty texts are treated as duplicates, so only one is kept, as with duplicate rows.
A null language or source forms its own group during mixing, and a null id alone does not cause a row to be dropped.
"""

from pyspark.sql import DataFrame, SparkSession

from donorlens.llm.exact_dedup import drop_exact_duplicates
from donorlens.llm.mixing import mix_documents
from donorlens.llm.near_dedup import drop_near_duplicates
from donorlens.llm.packing import plan_batches
from donorlens.llm.queries import (
    MIXTURE,
    REJECTED_CATEGORIES,
    read_corpus_table,
    train_toxicity_chain,
)
from donorlens.llm.tokens import Tokenizer
from donorlens.llm.toxicity import drop_rejected
from donorlens.sources.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a classifier chain trained on the labels in ``sf_dir``."""
    return drop_rejected(docs, train_toxicity_chain(spark, sf_dir), REJECTED_CATEGORIES)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the one with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to the target weights. Documents from underrepresented sources may be sampled twice."""
    return mix_documents(docs, MIXTURE, Tokenizer.load().count("text"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document sequence a length bucket and a position in a batch."""
    return plan_batches(docs, Tokenizer.load())


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("minhash_near_dedup", remove_near_copies),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
