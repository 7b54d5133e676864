"""Test numeric parsing and string helpers. The malformed inputs are synthetic."""

import itertools

import pytest
from pyspark.sql.functions import length

from tests.support import apply_column_function, collect_multiset, create_df
from weighbridge.functions.parsing import (
    KG_PER_POUND,
    parse_int,
    parse_quantity,
    quoted_pounds,
    repair_weight_kg,
)
from weighbridge.functions.text import fingerprint, truncate_to_bytes, name_key
from weighbridge.operators.columns import conform_to_schema, derive_measures
from weighbridge.schema import CURATED_SCHEMA


@pytest.fixture(params=["true", "false"])
def in_either_ansi_mode(spark, request):
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.unset("spark.sql.ansi.enabled")


def test_parse_int_is_lenient_but_returns_null_for_invalid_input(
    spark, in_either_ansi_mode
):
    valid = {"2015": 2015, " 2016 ": 2016, "+2017.": 2017, "2017.9": 2017, "-0.9": 0}
    valid |= {"-2147483648": -(2**31), "0" * 30 + "7": 7}
    invalid = [
        None,
        "",
        "n/a",
        "2147483648",
        "2e3",
        ".5",
        "\t2020",
        "2020\n",
        "２０２０",
    ]
    expected = valid | dict.fromkeys(invalid)
    assert apply_column_function(spark, parse_int, expected) == expected


def test_parse_quantity_extracts_number_before_unit(spark, in_either_ansi_mode):
    valid = {
        "193.0 kg (425.5 pounds)": 193.0,
        "-5 kg": -5.0,
        "1e2 kg": 100.0,
        "120": 120.0,
    }
    valid |= {" 120  kg": 120.0, "5. kg": 5.0, ".5 kg": 0.5, "7 kgs or 8 kg": 7.0}
    invalid = [
        None,
        "",
        " ",
        " kg",
        "120kg",
        "120 KG",
        "1,200 kg",
        "265 pounds",
        "120\xa0kg",
    ]
    invalid += [
        "12f kg",
        "12d kg",
        "0x1p3 kg",
        "NaN kg",
        "inf kg",
        "1_000 kg",
        "1e999 kg",
    ]
    expected = valid | dict.fromkeys(invalid)
    assert (
        apply_column_function(spark, lambda text: parse_quantity(text, "kg"), expected)
        == expected
    )


def test_quoted_pounds_matches_only_at_end_of_string(spark):
    expected = {
        "1 kg (2.2 pounds)": 2.2,
        "1 kg (2 pounds)\n": None,
        "1 kg (2. pounds)": None,
    }
    assert apply_column_function(spark, quoted_pounds, expected) == expected


def test_only_unambiguous_weights_are_repaired(spark):
    repairable = {"120kg": 120.0, "\xa0120,5 KG (x)": 120.5, "1,2000 kg": 1.2}
    repairable |= {"265 Lbs": 265 * KG_PER_POUND}
    expected = repairable | dict.fromkeys(
        ["1,200 kg", "-120kg", "120 stone", "120kg or so", None]
    )
    assert apply_column_function(spark, repair_weight_kg, expected) == expected


def test_name_keys_ignore_case_spaces_and_hyphens_but_not_accents(spark):
    expected = {" ŻUBR X-1": "żubrx1", "Zubr\tX1": "zubr\tx1", None: None}
    assert apply_column_function(spark, name_key, expected) == expected


def test_truncate_to_bytes_never_splits_a_code_point(spark):
    inputs = ["".join(chars) for chars in itertools.product("aé€\U0001f600", repeat=3)]
    expected = {text: text.encode()[:5].decode(errors="ignore") for text in inputs}
    assert (
        apply_column_function(spark, lambda text: truncate_to_bytes(text, 5), inputs)
        == expected
    )


def test_fingerprint_distinguishes_nulls_empty_strings_and_column_positions(spark):
    columns = ["make", "model", "type"]
    combinations = list(itertools.product([None, "", "a", "aa", "\0\0\0\0"], repeat=3))
    df = create_df(spark, [dict(zip(columns, values)) for values in combinations * 2])
    counts = collect_multiset(df.select(fingerprint(columns).alias("digest")), "digest")
    assert list(counts.values()) == [2] * len(combinations)


def test_derive_measures_accepts_custom_parser(spark):
    df = create_df(spark, [{"top_speed": "fast"}])
    derived_df = derive_measures(
        df, {"top_speed": "km/h"}, lambda text, unit: length(text)
    )
    assert collect_multiset(derived_df, "top_speed", "top_speed_kmh") == {
        ("fast", 4): 1
    }


def test_conform_to_schema_adds_missing_and_drops_unknown_columns(spark):
    df = spark.sql("SELECT 'red' AS colour, 2020 AS year, 'Acme' AS make")
    conformed_df = conform_to_schema(df, CURATED_SCHEMA)
    assert conformed_df.schema.toNullable() == CURATED_SCHEMA
    assert collect_multiset(conformed_df, "make", "model", "year") == {
        ("Acme", None, 2020): 1
    }
