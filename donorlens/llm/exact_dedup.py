"""Exact deduplication using a stateful stream with no state expiry.

Texts are duplicates if they match after ASCII lowercasing; null is treated as an empty string. For each digest, the
RocksDB state holds the row count, the id and locator of the retained row, and the locator of the first row seen.
A ``locator`` is a file path and row index. No text is kept in state. When a digest repeats, both texts are read
back from the source and compared in full, so a hash collision never drops a document.
"""

from string import ascii_lowercase, ascii_uppercase
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from donorlens.llm.expressions import unique_column_name
from donorlens.llm.joins import salted_join, bloom_semi_join, bloom_anti_join
from donorlens.operators.combine import union_by_name
from donorlens.sources.filesystem import exists, literal_path
from donorlens.sources.incremental import AppendTable, Batch, KeyedTable
from donorlens.sources.scratch import (
    Materializer,
    materialize,
    create_scratch_dir,
    working_tables,
)
from donorlens.sources.tables import read_parquet_stream
from donorlens.streaming.runner import process_available_batches

_SOURCE_SCHEMA = "doc_id long, text string"
_LOCATOR = "struct<file: string, row: long>"
_ARRIVAL_SCHEMA = f"doc_id long, locator {_LOCATOR}, sha256 binary"
_GROUP_SCHEMA = (
    f"digest binary, copies long, keeper struct<doc_id: long, locator: {_LOCATOR}>"
)


def _locator(source_df: DataFrame) -> Column:
    metadata = source_df.metadataColumn("_metadata")
    return F.struct(
        metadata["file_path"].alias("file"), metadata["row_index"].alias("row")
    )


def _select_texts_with_locators(source_df: DataFrame) -> DataFrame:
    return source_df.select(
        "doc_id",
        _locator(source_df).alias("locator"),
        F.coalesce("text", F.lit("")).alias("text"),
    )


def _normalise_text(text_col: str) -> Column:
    return F.translate(text_col, ascii_uppercase, ascii_lowercase)


def _duplicate_group_aggs() -> list[Column]:
    return [
        F.count("*").alias("copies"),
        F.max(F.struct("doc_id", "locator")).alias("keeper"),
    ]


class DuplicateIndex:
    """Incremental deduplication index over an append-only Parquet table of ``doc_id`` and ``text``.

    Each duplicate group retains the row with the largest id, even if it arrives later. Null ids sort lowest, and
    exactly one copy of identical rows is retained. Texts are compared in full regardless of length, other columns are
    ignored, and empty input produces no decisions.

    Source files must not be modified or moved. State is keyed by the first ``digest_bytes`` bytes of the SHA-256 hash.
    Fewer bytes mean smaller state and more comparisons, but the same result. Always reopen with the same value.
    """

    def __init__(
        self, spark: SparkSession, store_dir: str, digest_bytes: int = 16
    ) -> None:
        self._spark = spark
        self._checkpoint_dir = f"{store_dir}/checkpoint"
        self._digest = F.substring("sha256", 1, digest_bytes)
        self._arrivals = AppendTable(spark, f"{store_dir}/arrivals", _ARRIVAL_SCHEMA)
        self._groups = KeyedTable(
            spark, f"{store_dir}/groups", _GROUP_SCHEMA, ["digest"]
        )
        self._collisions = AppendTable(
            spark,
            f"{store_dir}/collisions",
            f"digest binary, locator {_LOCATOR}, text string",
        )

    def ingest(self, source_dir: str, files_per_batch: int = 10_000) -> None:
        """Ingest files added to ``source_dir`` since the last call. Call again to resume after an interruption."""
        stream = _select_texts_with_locators(
            read_parquet_stream(
                self._spark, source_dir, _SOURCE_SCHEMA, files_per_batch
            )
        )
        # Use built-in functions: a UDF would start dedicated Python workers that outlive the stream.
        sha256 = F.unhex(F.sha2(_normalise_text("text"), 256)).alias("sha256")
        # Both branches below reuse this shuffle, so each text is read and hashed once.
        hashed_df = stream.select("doc_id", "locator", sha256).repartition(
            "locator", "doc_id"
        )
        # In a stream, current_timestamp() is the micro-batch timestamp, which is stable across replays.
        timestamped_df = hashed_df.withColumn("seen_at", F.current_timestamp())
        first_seen = F.min(F.struct("seen_at", "locator"))["locator"].alias(
            "first_seen"
        )
        state_df = timestamped_df.groupBy(self._digest.alias("digest")).agg(
            *_duplicate_group_aggs(), first_seen
        )
        process_available_batches(
            union_by_name([hashed_df, state_df]),
            self._checkpoint_dir,
            self._store_batch,
            release_state=True,
        )

    def decisions(self) -> DataFrame:
        """Return the deduplication decision for each ingested row.

        Columns: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``locator``.
        """
        hashed_df = self._arrivals.read().withColumn("digest", self._digest)
        grouped_df = salted_join(
            hashed_df, self._groups.read(), "digest", ["locator"], "inner"
        )
        collisions = self._collisions.read()
        if not collisions.isEmpty():
            grouped_df = _resolve_hash_collisions(grouped_df, collisions)
        return grouped_df.select(
            "doc_id",
            F.col("keeper.doc_id").alias("keep_id"),
            F.col("copies").alias("group_size"),
            (F.col("locator") == F.col("keeper.locator")).alias("kept"),
            F.lower(F.hex("sha256")).alias("text_sha256"),
            "locator",
        )

    def _store_batch(self, batch_df: DataFrame, batch: Batch) -> bool:
        with working_tables(self._spark) as store:
            batch_df = store(batch_df)
            hashed_df = batch_df.filter(F.isnull("copies"))
            groups = batch_df.filter(F.isnotnull("copies"))
            duplicate_groups = groups.filter(F.col("copies") > 1).select(
                "digest", "first_seen"
            )
            candidates = salted_join(
                hashed_df.select(self._digest.alias("digest"), "locator"),
                duplicate_groups,
                "digest",
                ["locator"],
            )
            candidates = store(
                candidates.filter(F.col("locator") != F.col("first_seen"))
            )
            self._collisions.append(_find_hash_collisions(candidates, store), batch)
            self._groups.upsert(groups, batch)
            self._arrivals.append(hashed_df, batch)
        return True


def _find_hash_collisions(candidates: DataFrame, store: Materializer) -> DataFrame:
    """Return candidates whose text differs from the first row with the same digest, with their normalised ``text``."""
    locators = candidates.select(
        F.explode(F.array("locator", "first_seen")).alias("locator")
    )
    # This collect is bounded by the file listing that Spark already needs to read the source.
    files = [
        literal_path(row.file)
        for row in locators.select("locator.file").distinct().collect()
    ]
    if not files:
        return candidates.withColumn("text", F.lit(""))
    source_df = _select_texts_with_locators(
        candidates.sparkSession.read.schema(_SOURCE_SCHEMA).parquet(*files)
    ).drop("doc_id")
    texts = store(bloom_semi_join(source_df, F.col("locator"), locators))
    first_texts = texts.toDF("first_seen", "first_text")
    text_pairs = salted_join(candidates, first_texts, "first_seen", ["locator"]).join(
        texts, "locator", "left"
    )
    text = _normalise_text("text")
    first_text = _normalise_text("first_text")
    is_equal = F.when(F.col("text") == F.col("first_text"), True).otherwise(
        text == first_text
    )
    missing_row_error = F.raise_error(
        F.lit("A source file no longer holds a row that it held when it was indexed")
    )
    return text_pairs.filter(~F.coalesce(is_equal, missing_row_error)).withColumn(
        "text", text
    )


def _resolve_hash_collisions(grouped_df: DataFrame, collisions: DataFrame) -> DataFrame:
    """Recompute ``copies`` and ``keeper`` per distinct text for digests with hash collisions."""
    variants = collisions.groupBy("text").agg(F.min("locator").alias("variant"))
    variant_lookup = collisions.join(variants, "text").select("locator", "variant")
    digests = collisions.select("digest").distinct()
    colliding_df = (
        grouped_df.drop("copies", "keeper")
        .join(digests, "digest", "left_semi")
        .join(variant_lookup, "locator", "left")
        .withColumn("variant", F.struct("digest", "variant"))
    )
    resolved_df = salted_join(
        colliding_df,
        colliding_df.groupBy("variant").agg(*_duplicate_group_aggs()),
        "variant",
        ["locator"],
    )
    return grouped_df.join(digests, "digest", "left_anti").unionByName(
        resolved_df.drop("variant")
    )


def _find_source_parquet_dir(docs: DataFrame) -> str | None:
    """Return the source directory if ``docs`` is a full, untransformed scan of one Parquet directory, else None."""
    spark = docs.sparkSession
    files = set(docs.inputFiles())
    parent_dirs = {uri.rpartition("/")[0] for uri in files}
    if len(parent_dirs) != 1:
        return None
    uri = parent_dirs.pop()
    # sameSemantics only matches scans whose paths are written the same way, so try each form.
    for source_dir in dict.fromkeys(
        map(literal_path, (uri, uri.replace(":///", ":/"), urlsplit(uri).path))
    ):
        if exists(spark, source_dir):
            source_df = spark.read.schema(docs.schema).parquet(source_dir)
            if docs.sameSemantics(source_df) and set(source_df.inputFiles()) == files:
                return source_dir
    return None


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate documents using a ``DuplicateIndex``, preserving all columns.

    Locators require file-backed rows. A DataFrame read directly from a Parquet directory is indexed in place, and its
    files must not change until the result has been consumed. Any other input is first written to a scratch table.
    """
    spark = docs.sparkSession
    scratch_dir = create_scratch_dir(spark)
    source_dir = _find_source_parquet_dir(docs)
    if source_dir is None:
        source_dir = f"{scratch_dir}/source"
        docs.write.parquet(source_dir, compression="zstd")
    index = DuplicateIndex(spark, f"{scratch_dir}/index")
    index.ingest(source_dir)
    duplicates = materialize(index.decisions().filter(~F.col("kept")).select("locator"))
    source_df = spark.read.schema(docs.schema).parquet(source_dir)
    locator_col = unique_column_name("locator", docs)
    return bloom_anti_join(
        source_df.withColumn(locator_col, _locator(source_df)),
        F.col(locator_col),
        duplicates,
    ).drop(locator_col)
