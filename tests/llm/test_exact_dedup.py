"""Streaming deduplication matches a full-text comparison, even with hash collisions and late-arriving files."""

import pytest
from pyspark.errors import StreamingQueryException

from donorlens.llm import queries
from donorlens.llm.exact_dedup import DuplicateIndex, drop_exact_duplicates
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    append_parquet_file,
    create_dataframe,
)
from tests.support import (
    assert_matches_sql,
    collect_sorted_rows,
    sample_dir,
    interrupt_after_marker,
)

LONG_TEXT = "word " * 400_000
FIRST = [
    (1, "Same"),
    (5, "sAME"),
    (2, None),
    (3, ""),
    (4, "Été"),
    (6, "été"),
    (7, LONG_TEXT + "a"),
    (8, LONG_TEXT + "b"),
]
FIRST += [(n, f"text {n % 300}") for n in range(1000, 1500)] + [
    (None, "same"),
    (None, "no id"),
    (9, "x"),
    (9, "x"),
]
SECOND_BATCH = [
    (50, "same"),
    (0, "same"),
    (51, "ÉTé"),
    (52, LONG_TEXT.upper() + "A"),
    (53, "same "),
]
SECOND_BATCH += [(n, "Text 7") for n in range(2000, 2400)] + [
    (n, f"TEXT {n % 400}") for n in range(3000, 3400)
]


def test_sample_data_matches_sql(spark):
    data_dir = sample_dir("sf0.01")
    assert_matches_sql(
        queries.exact_duplicates(spark, data_dir),
        queries.EXACT_DUPLICATES_SQL,
        data_dir,
    )


@pytest.mark.parametrize(
    "digest_bytes", [16, 1], ids=["distinct_digests", "colliding_digests"]
)
def test_incremental_ingest_with_restart_matches_batch_result(
    spark, tmp_path, digest_bytes
):
    data_dir = tmp_path / "the data"
    source = data_dir / "documents.parquet"
    DuplicateIndex(spark, str(tmp_path / "index"), digest_bytes).ingest(
        append_parquet_file(source, FIRST)
    )
    index = DuplicateIndex(spark, str(tmp_path / "index"), digest_bytes)
    with interrupt_after_marker("collisions"):
        index.ingest(append_parquet_file(source, SECOND_BATCH))
    index.ingest(str(source))
    assert_matches_sql(
        index.decisions().drop("locator"), queries.EXACT_DUPLICATES_SQL, str(data_dir)
    )


def test_digest_match_raises_when_original_file_is_missing(spark, tmp_path):
    index = DuplicateIndex(spark, str(tmp_path / "index"))
    index.ingest(append_parquet_file(tmp_path / "source", [(1, "a")]))
    next((tmp_path / "source").iterdir()).rename(tmp_path / "moved")
    with pytest.raises(StreamingQueryException, match="PATH_NOT_FOUND"):
        index.ingest(append_parquet_file(tmp_path / "source", [(2, "a")]))


def test_drop_exact_duplicates_keeps_one_row_per_text_and_all_columns(spark):
    docs = create_dataframe(
        spark, [(1, "a"), (2, "A"), (3, None), (4, ""), (5, "b"), (5, "b"), (None, "c")]
    )
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted_rows(deduplicated) == [
        (*row, *CONFLICTING_COLUMN_NAMES)
        for row in [(None, "c"), (2, "A"), (4, ""), (5, "b")]
    ]


@pytest.mark.parametrize("scheme", ["", "file://"])
def test_parquet_input_is_indexed_in_place(spark, tmp_path, scheme):
    docs = spark.read.parquet(
        scheme
        + append_parquet_file(tmp_path / "the docs", [(1, "a"), (2, "A"), (3, "b")])
    )
    deduplicated = drop_exact_duplicates(docs)
    assert collect_sorted_rows(deduplicated) == [(2, "A"), (3, "b")] and set(
        docs.inputFiles()
    ) <= set(deduplicated.inputFiles())


def test_ignores_stored_rows_outside_input_dataframe(spark, tmp_path):
    docs = spark.read.parquet(append_parquet_file(tmp_path, [(1, "a"), (2, "A")]))
    assert collect_sorted_rows(drop_exact_duplicates(docs.filter("doc_id = 1"))) == [
        (1, "a")
    ]
    append_parquet_file(tmp_path, [(3, "a")])
    assert collect_sorted_rows(drop_exact_duplicates(docs)) == [(2, "A")]


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(create_dataframe(spark, [])).collect() == []
