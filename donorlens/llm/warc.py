"""Write a DataFrame of pages to WARC archives, and read archives into a DataFrame of payload chunks.

The reader streams payloads instead of loading whole records. Each chunk is a row identified by ``record_id`` and
``chunk_no``, with the running length and SHA-1 of the payload through that chunk. Tasks open archives through
``pyarrow.fs``, so the folder can be on a shared disk, HDFS, S3, GCS or Azure.
"""

import gzip
import hashlib
import io
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from string import punctuation
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from donorlens.llm.joins import salted_join, split_by_bloom_filter
from donorlens.llm.warc_records import labelled_sha1, read_records, write_record
from donorlens.operators.combine import union_by_name
from donorlens.session import get_shuffle_partitions
from donorlens.sources.filesystem import exists, get_qualified_uri
from donorlens.sources.scratch import materialize, working_tables

PAGE_ID_FIELD = "WARC-Page-ID"
# WARC 1.1 profile URI for revisit records whose payload is identical to that of another record.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BUFFER_BYTES = 1 << 20
_BATCH_BYTES = 8 << 20
_ROW_OVERHEAD_BYTES = 2048

CHUNK_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "record_no": pa.int64(),
        "record_id": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "http_head": pa.binary(),
        "chunk_no": pa.int64(),
        "is_last": pa.bool_(),
        "chunk": pa.binary(),
        "bytes_so_far": pa.int64(),
        "sha1_so_far": pa.string(),
        "digest_matches": pa.bool_(),
    }
)


def _escape_target_uri(url: str | None) -> str:
    """Percent-encode any characters in the URL that could break a header line."""
    return quote(url, safe=punctuation) if url else "about:blank"


def _record_id(page: dict, digest: str, date: str) -> str:
    return f"<{uuid5(NAMESPACE_URL, repr((page['page_id'], page['url'], digest, date))).urn}>"


def _write_page(
    archive: pa.NativeFile, page: dict, payload: memoryview, date: str
) -> None:
    digest = labelled_sha1(hashlib.sha1(payload).digest())
    original = page["original"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_target_uri(page["url"]),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if page["page_id"] is not None:
        fields[PAGE_ID_FIELD] = str(page["page_id"])
    if original:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(original, digest, date)
        fields["WARC-Refers-To-Target-URI"] = _escape_target_uri(original["url"])
        fields["WARC-Refers-To-Date"] = date
    write_record(
        archive,
        fields,
        _HTTP_HEADER_TEMPLATE % len(payload),
        payload[:0] if original else payload,
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    fetched_at: datetime,
    min_revisit_bytes: int = 1000,
    archive_bytes: int = 1 << 30,
) -> DataFrame:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to a new folder and return the manifest.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id (ties broken by URL)
    is written as a response record and the others as revisit records that refer to it. Null ids sort lowest, null
    HTML is treated as empty, and a null URL becomes ``about:blank``. Exact duplicate rows produce identical
    records. Pages are never truncated, other columns are ignored, and empty input produces no archives.

    The manifest is saved to ``folder/manifest`` and lists each ``archive`` with its ``n_records`` and ``n_bytes``.
    Each task attempt writes its own files, so only those listed in the manifest are valid output.
    """
    spark = pages.sparkSession
    if exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds archives")
    uri = get_qualified_uri(spark, folder)
    date = f"{fetched_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = FileSystem.from_uri(uri)
        rows = chain.from_iterable(
            zip(b.drop_columns("html").to_pylist(), b["html"], strict=True)
            for b in batches
        )
        for first_row in rows:
            filesystem.create_dir(path)
            name, n_records = f"{uuid4().hex}.warc.gz", 0
            with filesystem.open_output_stream(
                f"{path}/{name}", None, _BUFFER_BYTES
            ) as archive:
                for page, html in chain([first_row], rows):
                    _write_page(archive, page, memoryview(html.as_buffer()), date)
                    n_records += 1
                    if (size := archive.tell()) >= archive_bytes:
                        break
            yield pa.record_batch(
                {
                    "archive": [f"{uri}/{name}"],
                    "n_records": [n_records],
                    "n_bytes": [size],
                }
            )

    rows = pages.select(
        F.col("page_id").cast("long"),
        "url",
        F.coalesce("html", F.lit("")).alias("html"),
    )
    rows = rows.withColumn(
        "payload",
        F.when(
            F.octet_length("html") >= min_revisit_bytes, F.unhex(F.sha2("html", 256))
        ),
    )
    page_key = F.struct("page_id", "url")
    with working_tables(spark) as store:
        originals = store(
            rows.where(F.octet_length("html") >= min_revisit_bytes)
            .groupBy("payload")
            .agg(F.when(F.count("*") > 1, F.max(page_key)).alias("original"))
            .where(F.isnotnull("original"))
        )
        duplicate_candidates, unique_pages = split_by_bloom_filter(
            rows, F.col("payload"), originals.select("payload")
        )
        revisits = salted_join(
            store(duplicate_candidates), originals, "payload", ["page_id", "url"]
        )
        records = union_by_name(
            [
                unique_pages,
                revisits.withColumn(
                    "original", F.when(F.col("original") != page_key, F.col("original"))
                ),
            ]
        )
        manifest = records.drop("payload").mapInArrow(
            write_partition, "archive string, n_records long, n_bytes long"
        )
        manifest.write.parquet(f"{folder}/manifest")
    return spark.read.schema(manifest.schema).parquet(f"{folder}/manifest")


def _digest_matches(fields: dict[str, str], digest: bytes) -> bool | None:
    declared_digest = fields.get("warc-payload-digest", "").lower()
    if fields.get("warc-type") == "revisit" or not declared_digest.startswith("sha1:"):
        return None
    return declared_digest in (labelled_sha1(digest).lower(), f"sha1:{digest.hex()}")


def _iter_chunk_rows(uri: str, chunk_bytes: int) -> Iterator[dict]:
    filesystem, path = FileSystem.from_uri(uri)
    with io.BufferedReader(
        filesystem.open_input_stream(path, None), _BUFFER_BYTES
    ) as stream:
        archive = gzip.GzipFile(fileobj=stream) if path.endswith(".gz") else stream
        try:
            for record_no, (fields, http_header, chunks) in enumerate(
                read_records(archive, chunk_bytes)
            ):
                record = {
                    "archive": uri,
                    "record_no": record_no,
                    "record_id": fields.get("warc-record-id"),
                }
                sha1, size = hashlib.sha1(), 0
                for chunk_no, (chunk, is_last) in enumerate(chunks):
                    sha1.update(chunk)
                    size += len(chunk)
                    yield record | {
                        "fields": fields,
                        "http_head": http_header,
                        "chunk_no": chunk_no,
                        "is_last": is_last,
                        "chunk": chunk,
                        "bytes_so_far": size,
                        "sha1_so_far": sha1.hexdigest(),
                        "digest_matches": (
                            _digest_matches(fields, sha1.digest()) if is_last else None
                        ),
                    }
        except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            raise ValueError(f"The archive {uri} is damaged: {error}") from error


def read_chunks(archives: DataFrame, chunk_bytes: int = 65_536) -> DataFrame:
    """Read the ``.warc`` or ``.warc.gz`` URIs in the ``archive`` column into one row per payload chunk.

    Every record produces at least one row, even if its payload is empty. ``fields`` holds the WARC headers, keyed
    by lowercase name. On a record's last row, ``digest_matches`` indicates whether the payload matches the declared
    SHA-1; it is null for revisit records or if no SHA-1 is declared. A truncated or malformed archive fails the job.
    """
    if chunk_bytes < 1:
        raise ValueError("A chunk needs at least one byte")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for uri in chain.from_iterable(
            batch["archive"].to_pylist() for batch in batches
        ):
            for row in _iter_chunk_rows(uri, chunk_bytes):
                rows.append(row)
                size += len(row["chunk"]) + len(row["http_head"]) + _ROW_OVERHEAD_BYTES
                if size >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, CHUNK_SCHEMA)
                    rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, CHUNK_SCHEMA)

    repartitioned = archives.select("archive").repartition(
        get_shuffle_partitions(archives.sparkSession), "archive"
    )
    return repartitioned.mapInArrow(read_partition, from_arrow_schema(CHUNK_SCHEMA))


def extract_captured_pages(chunks: DataFrame) -> DataFrame:
    """Return ``page_id``, ``payload_bytes``, ``payload_digest`` and ``record_type`` per response or revisit record.

    The length and SHA-1 are computed from the bytes read. A revisit inherits both from the response it references,
    and ``refers_to`` holds that response's page id. All three are null if the response is missing from ``chunks``.
    """
    fields = F.col("fields")
    response_id = F.when(
        fields["warc-type"] == "revisit", fields["warc-refers-to"]
    ).otherwise(F.col("record_id"))
    records = materialize(
        chunks.where(
            F.col("is_last") & fields["warc-type"].isin("response", "revisit")
        ).select(
            fields[PAGE_ID_FIELD.lower()].try_cast("long").alias("page_id"),
            F.col("bytes_so_far").alias("payload_bytes"),
            F.col("sha1_so_far").alias("payload_digest"),
            fields["warc-type"].alias("record_type"),
            response_id.alias("response_id"),
        )
    )
    responses, revisits = (
        records.where(F.col("record_type") == kind) for kind in ("response", "revisit")
    )
    payload = F.max(
        F.struct(F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest")
    ).alias("payload")
    payloads = (
        responses.groupBy("response_id").agg(payload).select("response_id", "payload.*")
    )
    resolved = salted_join(
        revisits.drop("payload_bytes", "payload_digest"),
        payloads,
        "response_id",
        ["page_id"],
    )
    return union_by_name([responses, resolved]).drop("response_id")
