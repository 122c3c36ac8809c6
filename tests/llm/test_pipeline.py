"""End-to-end tests that each corpus pipeline stage transforms the previous stage's output."""

from collections import Counter

import pyarrow as pa
import pytest

import corpus_pipeline
from donorlens.llm.queries import read_corpus_table
from donorlens.sources.scratch import materialize
from tests.llm.support import (
    append_parquet_file,
    ascii_lower,
    create_dataframe,
    load_sample_rows,
    brute_force_shingle_dedup,
)
from tests.support import sample_dir

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)
EDGE_CASE_ROWS = [
    (None,) * 5,
    (1, "", "en", None, 0),
    (2, "a b " * 9000, None, "src1", None),
    *[(3, "c", "de", "x", 1)] * 2,
]
LABELS_SCHEMA = pa.schema({"doc_id": "int64", "quality": "int32", "toxic": "int32"})


def test_each_stage_produces_expected_output_on_sample_data(spark):
    data_dir = sample_dir("sf0.01")
    tables = [read_corpus_table(spark, data_dir)]
    for _, stage in corpus_pipeline.STAGES:
        tables.append(materialize(stage(spark, tables[-1], data_dir)))
    assert all(table.dtypes == tables[0].dtypes for table in tables[:-1])
    non_toxic, exact_deduped, near_deduped, mixed, packed = (
        table.collect() for table in tables[1:]
    )

    def count_by_doc_id(rows):
        return Counter(row.doc_id for row in rows)

    retained_ids = count_by_doc_id(non_toxic)
    misclassified = [
        row
        for row in load_sample_rows("labels")
        if row["toxic"] == (row["doc_id"] in retained_ids)
    ]
    # A garbled text can still be labelled toxic even though it no longer contains the insults.
    assert (
        all(row["toxic"] and not row["quality"] for row in misclassified)
        and len(misclassified) <= 2
    )
    assert count_by_doc_id(exact_deduped) == Counter(
        {ascii_lower(row.text): row.doc_id for row in sorted(non_toxic)}.values()
    )
    assert count_by_doc_id(near_deduped) == Counter(
        doc_id
        for doc_id, *_, is_kept in brute_force_shingle_dedup(
            [row[:2] for row in exact_deduped]
        )
        if is_kept
    )
    assert len(non_toxic) > len(exact_deduped) > len(near_deduped)
    assert set(mixed) < set(near_deduped) and max(count_by_doc_id(mixed).values()) == 2
    assert count_by_doc_id(
        row for row in packed if row.token_start == 0
    ) == count_by_doc_id(mixed)


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS], ids=["empty", "odd"])
def test_pipeline_handles_empty_and_edge_case_input(spark, tmp_path, rows):
    create_dataframe(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    append_parquet_file(
        tmp_path / "labels.parquet", [(row[0], None, 0) for row in rows], LABELS_SCHEMA
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty() == (not rows)
