"""Resolve each make and model to a canonical spelling.

Names that differ only in case, spaces and hyphens always match. Names that differ by a one-letter
typo match only if their specifications also agree: two models of a make must have the same engine,
and most models of the rarer make must appear under the other make with the same engine.
Differences in digits and short words are never treated as typos, because "650", "650 S" and
"650 SE" are different motorcycles that share an engine.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    char_length,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    flatten,
    lit,
    ln,
    lower,
    nullif,
    overlay,
    regexp_count,
    regexp_replace,
    split,
    struct,
    transform,
    trim,
    upper,
    when,
    xxhash64,
)

from weighbridge.functions.parsing import parse_quantity
from weighbridge.functions.text import fingerprint, name_key
from weighbridge.operators.joins import HotKeys, shuffle_join
from weighbridge.schema import MEASURE_UNITS
from weighbridge.storage import materialize

# Matches any letter in a word of at least four letters.
_LETTER_IN_LONG_WORD = r"\p{L}(?:(?=\p{L}{3})|(?<=\p{L}{2})(?=\p{L}{2})|(?<=\p{L}{3})(?=\p{L})|(?<=\p{L}{4}))"
_MARKER = "\x00"

# Typos drop letters more often than they add them, so prefer a name over one that is a letter
# shorter unless the shorter name is this many times as frequent.
_LONGER_NAME_ODDS = 4


def resolve_canonical_names(raw_df: DataFrame) -> DataFrame:
    """Return each distinct make and model with `canonical_make`, `canonical_model` and `n_rows`.

    `match_kind` is "canonical" if both names are unchanged, "misspelt" if either contains a typo,
    and "restyled" otherwise. A canonical name always resolves to itself.
    """
    displacement = parse_quantity(col("displacement"), MEASURE_UNITS["displacement"])
    engine = array(displacement.cast("string"), nullif(col("bore_stroke"), lit("")))
    listings_df = materialize(
        raw_df.dropna(subset=["make", "model"])
        .groupBy("make", "model", engine.alias("engine"))
        .agg(count("*").alias("n_rows"))
    )
    listings_df = materialize(
        _with_canonical_name(listings_df, "make", lit(""), name_key(col("model")))
    )
    listings_df = _with_canonical_name(
        listings_df, "model", col("canonical_make"), lit("")
    )

    original = array("make", "model")
    resolved = array("canonical_make", "canonical_model")
    match_kind = (
        when(original == resolved, "canonical")
        .when(
            transform(original, name_key) == transform(resolved, name_key), "restyled"
        )
        .otherwise("misspelt")
    )
    return (
        listings_df.groupBy("make", "model", "canonical_make", "canonical_model")
        .agg(F.sum("n_rows").alias("n_rows"))
        .withColumn("match_kind", match_kind)
    )


def _with_canonical_name(
    listings_df: DataFrame, column: str, scope: Column, product: Column
) -> DataFrame:
    """Add `canonical_<column>`, matching names only within the same `scope`.

    A typo is corrected only if most of its `product` values share an `engine` value with the match.
    """
    scoped_df = listings_df.withColumns(
        {"scope": scope, "letters": name_key(col(column))}
    )
    keyed_df = scoped_df.withColumn("name_id", fingerprint(["scope", "letters"]))
    names_df = materialize(_select_preferred_spellings(keyed_df, column))
    hot_keys = HotKeys.of(keyed_df, ["name_id"])
    evidence = explode("engine").alias("evidence")
    evidence_df = keyed_df.select(
        "name_id", product.alias("product"), evidence
    ).dropna()
    corrections_df = _select_corrections(
        hot_keys.join(evidence_df, _find_typo_candidates(names_df)).distinct(), names_df
    )
    canonical = coalesce("correction", "spelling").alias(f"canonical_{column}")
    resolved_df = shuffle_join(names_df, corrections_df, ["name_id"], "left").select(
        "name_id", canonical
    )
    return hot_keys.join(keyed_df, resolved_df).drop("name_id", "scope", "letters")


def _select_preferred_spellings(keyed_df: DataFrame, column: str) -> DataFrame:
    """Select each name's most frequent `spelling`. Ties prefer trimmed, mixed-case, then spaced."""
    name = col(column)
    preference = struct(
        "n_rows",
        name == trim(regexp_replace(name, " +", " ")),
        (name != lower(name)) & (name != upper(name)),
        regexp_count(name, lit(" ")),
        name,
    )
    return (
        keyed_df.groupBy("name_id", "scope", name)
        .agg(F.sum("n_rows").alias("n_rows"))
        .withColumn("preference", preference)
        .groupBy("name_id", "scope")
        .agg(
            F.max("preference")[column].alias("spelling"),
            F.sum("n_rows").alias("n_rows"),
        )
    )


def _find_typo_candidates(names_df: DataFrame) -> DataFrame:
    """Return `name_id`, `odds` and the blocking key `remainder` for names one typo from another.

    Uses symmetric deletion to avoid pairwise comparison: two names are candidates if deleting at
    most one letter from each gives the same string. Block size is bounded by the number of ways to
    insert a letter into that string, regardless of catalogue size.
    """
    spelling = col("spelling")
    log_odds = ln("n_rows") + char_length(name_key(spelling)) * math.log(
        _LONGER_NAME_ODDS
    )
    variant_hashes = explode(_deletion_variant_hashes(col("scope"), spelling)).alias(
        "remainder"
    )
    return (
        names_df.withColumn("odds", log_odds)
        .select("name_id", "odds", variant_hashes)
        .withColumn("shared", count("*").over(Window.partitionBy("remainder")) > 1)
        .filter("shared")
        .drop("shared")
    )


def _deletion_variant_hashes(scope: Column, spelling: Column) -> Column:
    """Hash a name's key and every variant with one letter deleted from a long word."""
    marked_key = name_key(
        regexp_replace(lower(spelling), _LETTER_IN_LONG_WORD, _MARKER)
    )
    positions = transform(
        split(marked_key, ""), lambda char, i: when(char == _MARKER, i + 1)
    )

    def hash_variants(key: Column) -> Column:
        def hash_deletion(position: Column) -> Column:
            return xxhash64(scope, overlay(key, lit(""), position, lit(1)))

        deletion_hashes = transform(array_compact(positions), hash_deletion)
        return array_union(array(xxhash64(scope, key)), deletion_hashes)

    return flatten(transform(array(name_key(spelling)), hash_variants))


def _select_corrections(candidates_df: DataFrame, names_df: DataFrame) -> DataFrame:
    """Select each candidate's `correction`: the most likely name sharing most of its products."""
    match_window = Window.partitionBy("remainder", "product", "evidence")
    top_candidate = F.max(struct("odds", "name_id")).over(match_window)
    matches_df = materialize(candidates_df.withColumn("likeliest", top_candidate))
    support_df = shuffle_join(
        matches_df.groupBy("name_id", "likeliest").agg(
            count_distinct("product").alias("n_shared")
        ),
        matches_df.groupBy("name_id").agg(
            count_distinct("product").alias("n_products")
        ),
        ["name_id"],
    )
    majority_match = when(2 * col("n_shared") > col("n_products"), col("likeliest"))
    best_match_id = coalesce(F.max(majority_match)["name_id"], "name_id").alias(
        "winner"
    )
    best_matches_df = materialize(support_df.groupBy("name_id").agg(best_match_id))
    # Only correct to names that resolve to themselves, so corrections never chain.
    canonical_df = shuffle_join(
        best_matches_df.filter(col("name_id") == col("winner")), names_df, ["name_id"]
    )
    corrections_df = canonical_df.select("winner", col("spelling").alias("correction"))
    return shuffle_join(best_matches_df, corrections_df, ["winner"])
