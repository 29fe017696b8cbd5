"""Tests for the cleaning rules, using synthetic rows. The malformed values are deliberate."""

import pytest
from pyspark.errors import SparkRuntimeException

from tests.builders import fact, frame, row, values
from waitscope import Settings, clean
from waitscope.errors import InvalidRowsError, MissingColumnsError
from waitscope.functions.text import WHITE_SPACE
from waitscope.operators.cleaning import invalid_rows, subtotal_rows
from waitscope.quality.raw_profile import release_schema_check, stage_counts
from waitscope.schema import FACT_SCHEMA, HOSPITAL, P50, RAW_COLUMNS, RELEASE_HEADERS
from waitscope.sources.quarantine import quarantine_invalid_rows


def test_cleaned_rows_match_fact_schema(spark):
    cleaned_df = fact(spark, [row(year=" 2023/24 ", quarter="Q3")])
    assert cleaned_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in FACT_SCHEMA
    ]
    assert tuple(cleaned_df.first())[5:] == (
        *(10, 10, 50.0, 100.0, False, False),
        *(2023, 3, 20233, False, False),
    )


def test_trims_only_leading_and_trailing_whitespace_from_labels(spark):
    unchanged = ["a  b", "é", "\N{ZERO WIDTH SPACE}x", "x\x1f", "~", "à", None]
    padded = [f"{space}x" for space in WHITE_SPACE] + [
        f"x{space}" for space in WHITE_SPACE
    ]
    cleaned_df = fact(
        spark, [row(hospital=name) for name in (*unchanged, *padded, WHITE_SPACE)]
    )
    assert values(cleaned_df, HOSPITAL) == [*unchanged, *["x"] * len(padded), ""]


def test_drops_only_rows_with_exact_subtotal_labels(spark):
    subtotals = [
        row(authority="All Health Authorities"),
        row(hospital="\tAll Facilities\xa0"),
        row(procedure="All Procedures ", quarter="Q9"),
    ]
    detail_rows = [
        row(procedure="All Other Procedures"),
        row(hospital="all facilities"),
        row(),
        row(),
    ]
    raw_df = frame(spark, subtotals + detail_rows)
    assert clean(raw_df).count() == len(detail_rows)
    assert tuple(stage_counts(raw_df).first()) == (7, 3, 0, 4)


def test_parses_counts_without_precision_loss(spark):
    expected = {
        **dict.fromkeys(
            ("<5", "NaN", "1,204", "5d", "", "0x10", "1e999", "٣", "5\x01", "e5", ".")
        ),
        **{
            "5.0": 5,
            " 7 ": 7,
            "\xa07": 7,
            "+7": 7,
            "1e2": 100,
            "60e-1": 6,
            "5.": 5,
            "-2": -2,
        },
        **{"007": 7, "0e999": 0, "-0.0": 0, "9007199254740993.0": 2**53 + 1},
        **{str(limit): limit for limit in (2**63 - 1, -(2**63))},
    }
    raw_df = frame(spark, [row(waiting=text) for text in expected])
    assert values(clean(raw_df), "waiting") == list(expected.values())
    assert invalid_rows(raw_df).isEmpty()


def test_percentiles_round_half_to_even(spark):
    expected = {
        "17.899999999999999": 17.9,
        "40.25": 40.2,
        "40.75": 40.8,
        ".5": 0.5,
        " 1e2 ": 100,
    }
    expected |= dict.fromkeys(("NaN", "Infinity", "1e999", "7.5d", "0x1p3", None))
    cleaned_df = fact(spark, [row(p50=text) for text in expected])
    assert values(cleaned_df, P50) == list(expected.values())


def test_suppression_and_anomaly_flags(spark):
    rows = [
        row(completed="<5", p50=None, p90=None),
        row(completed=8, p50=None),
        row(completed=0, p50="n/a"),
        row(p90=None),
    ]
    flags = values(fact(spark, rows), "percentile_suppressed", "anomalous_percentile")
    assert flags == [(True, False), (True, True), (True, False), (False, False)]


def test_period_flags_respect_settings(spark):
    raw_df = frame(spark, [row(year=year) for year in (2019, 2020, 2021, 2024, 2025)])
    assert values(clean(raw_df), "covid_flag") == [False, True, True, False, False]
    assert values(clean(raw_df), "provisional_flag") == [
        False,
        False,
        False,
        True,
        False,
    ]
    custom_df = clean(raw_df, Settings(disrupted_years=(), provisional_year="2025/26"))
    assert values(custom_df, "covid_flag", "provisional_flag") == [
        (False, False)
    ] * 4 + [(False, True)]


def test_invalid_rows_are_rejected_with_first_failure_reason(spark):
    bad_counts = ("5.5", ".5", str(2**63), "1e19", "1e-999999999", "9007199254740992.5")
    cases = [
        (row(year="FY23/24", quarter="Q5"), "bad_year"),
        (row(year=None), "bad_year"),
        (row(quarter="q2", waiting="5.5"), "bad_quarter"),
        (row(quarter=None), "bad_quarter"),
        *((row(completed=text), "bad_count") for text in bad_counts),
    ]
    raw_df = frame(spark, [raw_row for raw_row, _ in cases])
    expected = [{**raw_row, "reason": reason} for raw_row, reason in cases]
    assert [record.asDict() for record in invalid_rows(raw_df).collect()] == expected
    assert clean(raw_df).isEmpty()


def test_strict_mode_error_includes_invalid_value(spark, tmp_path):
    strict_settings = Settings(strict=True)
    raw_df = frame(spark, [row(), row(quarter="Q5")])
    with pytest.raises(SparkRuntimeException, match="invalid quarter 'Q5'"):
        clean(raw_df, strict_settings).collect()
    with pytest.raises(InvalidRowsError, match="invalid quarter 'Q5'"):
        quarantine_invalid_rows(raw_df, str(tmp_path), strict_settings)
    with pytest.raises(SparkRuntimeException, match="invalid completed '5.5'"):
        clean(frame(spark, [row(completed="5.5")]), strict_settings).count()
    invalid_subtotals = [
        row(hospital="All Facilities", quarter="Q5"),
        row(hospital="All Facilities", waiting="5.5"),
    ]
    with_subtotals_df = frame(spark, [row(), *invalid_subtotals])
    assert clean(with_subtotals_df, strict_settings).count() == 1
    assert subtotal_rows(with_subtotals_df, strict_settings).isEmpty()


def test_upper_case_and_typed_columns_are_accepted(spark):
    raw_df = frame(spark, [row()])
    typed_df = raw_df.withColumn("waiting", raw_df.waiting.cast("double")).toDF(
        *RELEASE_HEADERS
    )
    assert clean(typed_df).collect() == clean(raw_df).collect()


def test_reports_schema_drift_and_raises_on_missing_column(spark):
    raw_df = frame(spark, [row(), row()])
    assert tuple(release_schema_check(raw_df).first()) == (2, 9, "", "", False, True)
    drifted_df = raw_df.select(*reversed(RAW_COLUMNS)).withColumnRenamed(
        "waiting", "queue"
    )
    assert tuple(release_schema_check(drifted_df).first()) == (
        2,
        9,
        "WAITING",
        "QUEUE",
        True,
        False,
    )
    with pytest.raises(MissingColumnsError, match="waiting"):
        clean(drifted_df)
