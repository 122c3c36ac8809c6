"""Tests for the corpus operators' CLI."""

from donorlens.llm.__main__ import main
from tests.llm.support import load_sample_rows
from tests.support import sample_dir


def test_save_option_writes_result_to_parquet(spark, tmp_path):
    main(
        [
            "secret_findings",
            "--data",
            sample_dir("sf0.001"),
            "--save",
            str(tmp_path / "out"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == len(
        load_sample_rows("documents", "sf0.001")
    )
