"""Tests for column expressions, including property-based comparisons with Python's standard library."""

import csv
import io
import posixpath
from datetime import date, datetime
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from donorlens.functions import csv_text, dates, numbers, paths
from donorlens.functions.ages import STUDY_BANDS, AgeBands, age_at_visit
from tests.support import create_table_df

few_examples = settings(max_examples=10, deadline=None, database=None, derandomize=True)


def evaluate_column_function(spark, function, values, data_type="string"):
    df = spark.range(1).select(
        F.explode(F.lit(list(values)).cast(f"array<{data_type}>")).alias("value")
    )
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


def test_percentage_rounding_matches_python(spark):
    df = (
        spark.range(1, 201)
        .toDF("whole")
        .withColumn("part", F.explode(F.sequence(F.lit(0), "whole")))
    )
    label_col = numbers.format_share_label(
        F.col("part") * 1001, numbers.percent("part", "whole")
    )
    for whole, part, rounded, label in df.select(
        "*", numbers.rounded_percent("part", "whole"), label_col
    ).collect():
        assert rounded == round(part / whole * 100)
        assert label == f"{part * 1001:,} ({part / whole * 100:.1f}%)"


def test_lenient_number_parses_only_finite_decimals(spark):
    valid_cases = {"12": 12, " +7.5 ": 7.5, "4e0": 4, "-1E-1": -0.1, "5.": 5, ".5": 0.5}
    invalid_cases = [
        "",
        " ",
        "-",
        ".",
        "NaN",
        "Infinity",
        "1e999",
        "1,204",
        "3\n",
        "\t3",
        "3d",
        "0x1p3",
        "٣",
        None,
    ]
    assert evaluate_column_function(spark, numbers.lenient_number, valid_cases) == list(
        valid_cases.values()
    )
    assert set(
        evaluate_column_function(spark, numbers.lenient_number, invalid_cases)
    ) == {None}


def test_strict_parsers_reject_invalid_or_malformed_dates_and_times(spark):
    assert evaluate_column_function(spark, dates.strict_date, ["2024-02-29"]) == [
        date(2024, 2, 29)
    ]
    bad_dates = [
        "2023-02-29",
        "2024-2-29",
        "2024-02",
        " 2024-02-29",
        "2024-02-29\n",
        "2024-02-29T",
        "0000-01-01",
    ]
    assert set(evaluate_column_function(spark, dates.strict_date, bad_dates)) == {None}

    assert evaluate_column_function(
        spark, dates.strict_utc_time, ["2024-02-29T23:59:59Z"]
    ) == [datetime(2024, 2, 29, 23, 59, 59)]
    bad_times = [
        "2023-02-29T00:00:00Z",
        "2024-01-01T24:00:00Z",
        "2024-01-01T00:00:60Z",
        "2024-01-01T00:00:00",
    ]
    assert set(evaluate_column_function(spark, dates.strict_utc_time, bad_times)) == {
        None
    }


def test_age_bands_include_lower_bound_and_exclude_upper_bound(spark):
    labels = evaluate_column_function(
        spark, STUDY_BANDS.label, [None, 16, 17, 24, 25, 89, 90, 99, 100], "int"
    )
    assert labels == [
        None,
        None,
        "17-24",
        "17-24",
        "25-29",
        "85-89",
        "90+",
        "90+",
        None,
    ]
    with pytest.raises(ValueError, match="rising"):
        AgeBands((20, 20))


def test_age_at_visit_returns_null_on_overflow(spark):
    visits_df = create_table_df(spark, "visits", [(1, date(2020, 1, 1), -(2**31))])
    assert visits_df.select(age_at_visit()).first()[0] is None


@few_examples
@given(st.lists(st.text("ab./é \n", max_size=7), min_size=60, max_size=60))
def test_stem_and_extension_match_posixpath(spark, names):
    parts = evaluate_column_function(
        spark, lambda name: F.array(paths.stem(name), paths.extension(name)), names
    )
    assert parts == [
        list(posixpath.splitext(posixpath.basename(name))) for name in names
    ]


@few_examples
@given(
    st.lists(
        st.lists(st.text('a," \\é', max_size=5), min_size=1, max_size=5),
        min_size=30,
        max_size=30,
    ),
    st.sampled_from(["\n", "\r\n"]),
)
def test_csv_writer_output_round_trips(spark, rows, line_terminator):
    body = io.StringIO()
    csv.writer(body, lineterminator=line_terminator).writerows(rows)

    def parse_csv(text):
        return F.transform(
            csv_text.lines(text),
            lambda line: F.transform(csv_text.split_raw_fields(line), csv_text.unquote),
        )

    assert evaluate_column_function(
        spark,
        parse_csv,
        [body.getvalue(), "\ufeff" + line_terminator + body.getvalue()],
    ) == [rows, rows]


@pytest.mark.parametrize(
    ("name", "field"), [("date", "date"), ("date", '"date"'), ('(a "b"', '"(a ""b"""')]
)
def test_may_have_columns_has_no_false_negatives(spark, name, field):
    tokens = ["", "\N{BYTE ORDER MARK}", "\r", "\n", ",", "x", field]
    files_df = spark.createDataFrame(
        [("".join(parts),) for parts in product(tokens, repeat=4)], "body string"
    )
    has_column = F.array_contains(csv_text.header(csv_text.lines(F.col("body"))), name)
    outcomes = set(
        files_df.select(
            has_column, csv_text.may_have_columns(F.col("body"), [name])
        ).collect()
    )
    assert {(True, True), (False, False)} <= outcomes
    assert (True, False) not in outcomes
