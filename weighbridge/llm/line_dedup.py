"""Removing boilerplate: lines that have spread over many distinct sites.

A line that one site repeats a million times stays, and so does a line that a few sites share.
Everything here is a native expression, and the texts are shuffled once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    btrim,
    col,
    collect_set,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    octet_length,
    posexplode,
    replace,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from weighbridge.operators.joins import broadcast_join_if_small
from weighbridge.storage import materialize, temporary_steps

MIN_SITES = 10

# An estimate within this many standard errors of the threshold is replaced by an exact count.
_SKETCH_ERROR_MARGIN = 6


def remove_boilerplate(
    docs: DataFrame,
    site: str = "source",
    min_sites: int = MIN_SITES,
    sketch_bits: int = 12,
    *,
    spare_first: bool = False,
) -> DataFrame:
    """`docs` (`doc_id`, `text`, `site`) without the lines found on `min_sites` or more sites.

    Lines end at a line feed and are compared by a 64-bit hash, ignoring the white space around
    them. Blank lines always stay, and so does the order of the others. Each row comes back once,
    repeated rows and null ids included, with its `text` cleaned and the counts `n_lines` and
    `n_removed`, which replace any columns of those names. A null text stays null and has no lines;
    a text of nothing but boilerplate becomes empty. All null sites count as one site.

    With `spare_first`, each such line stays in the document with the smallest id among those that
    have it; null ids come last. Then an article that many sites copy whole survives once.
    """
    with temporary_steps() as keep:
        lines = materialize(extract_line_occurrences(docs, site))
        boilerplate = find_boilerplate_lines(lines, min_sites, sketch_bits)
        found = broadcast_join_if_small(lines, boilerplate, ["line_hash"], "left_semi")
        if spare_first:
            found = materialize(found)
            seniority = struct(col("doc.doc_id").isNull(), "doc")
            owners = found.groupBy("line_hash").agg(
                F.min(seniority)["doc"].alias("owner")
            )
            found = broadcast_join_if_small(found, owners, ["line_hash"]).filter(
                "doc != owner"
            )
        cuts = keep(found.groupBy("doc").agg(collect_set("line_no").alias("cut")))

    # Only the line numbers are held in memory for this join; the texts stream past them unsorted.
    wrapped = docs.select(_document_key().alias("doc"), struct("*").alias("row"))
    joined = wrapped.join(cuts.hint("shuffle_hash"), "doc", "left")
    text, cut = col("row.text"), col("cut")
    n_breaks = octet_length(text) - octet_length(replace(text, lit("\n")))
    cleaned = (
        col("row")
        .withField("text", when(cut.isNull(), text).otherwise(_remove_lines(text, cut)))
        .withField("n_lines", zeroifnull(n_breaks + 1))
        .withField("n_removed", zeroifnull(array_size(cut)))
    )
    return joined.select(cleaned.alias("row")).select("row.*")


def extract_line_occurrences(docs: DataFrame, site: str = "source") -> DataFrame:
    """`doc`, `site`, `line_no` and `line_hash` of each line that is not blank."""
    keyed = docs.select(
        _document_key().alias("doc"), xxhash64(site).alias("site"), "text"
    )
    lines = keyed.select("*", posexplode(split("text", "\n")).alias("line_no", "line"))
    trimmed = lines.withColumn("line", btrim("line", lit(" \t\r\f\v"))).filter(
        "line != ''"
    )
    return trimmed.select("doc", "site", "line_no", xxhash64("line").alias("line_hash"))


def find_boilerplate_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int = 12
) -> DataFrame:
    """The `line_hash` of each line that occurs with at least `min_sites` distinct values of `site`.

    Each task sends one HyperLogLog sketch per line, however often it met the line. The merged
    sketch settles every line that is clearly above or below the threshold. The others are counted
    exactly, which is cheap, because each of them has about `min_sites` sites.
    """
    spread = hll_sketch_estimate(hll_sketch_agg("site", sketch_bits)).alias("n_sites")
    doubt = 1 + min_sites * _SKETCH_ERROR_MARGIN * 1.04 / 2 ** (sketch_bits / 2)
    estimates = lines.groupBy("line_hash").agg(spread)
    n_sites = col("n_sites")
    possible = materialize(estimates.filter(n_sites > min_sites - doubt))

    is_certain = n_sites >= min_sites + doubt
    doubtful = possible.filter(~is_certain).select("line_hash")
    recounted = (
        broadcast_join_if_small(
            lines.select("line_hash", "site"), doubtful, ["line_hash"], "left_semi"
        )
        .groupBy("line_hash")
        .agg(count_distinct("site").alias("n_sites"))
    )
    confirmed = recounted.filter(n_sites >= min_sites)
    return possible.filter(is_certain).unionByName(confirmed).select("line_hash")


def _remove_lines(text: Column, line_nos: Column) -> Column:
    def rejoined(lines: Column) -> Column:
        staying = array_except(sequence(lit(0), size(lines) - 1), line_nos)
        return array_join(transform(staying, lambda line_no: lines[line_no]), "\n")

    # Bound to a lambda variable, the text is split once, and not again for each line that stays.
    return transform(array(split(text, "\n")), rejoined)[0]


def _document_key() -> Column:
    """What ties line numbers to their text, even if ids are null or used twice."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))
