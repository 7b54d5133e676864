"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All stages
except the last preserve the input columns, regardless of their names, and all accept an empty
DataFrame. Each stage fits models and computes statistics on its own input only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, sha2, size, struct, when

from weighbridge.llm.language_id import LanguageIdentifier
from weighbridge.llm.line_dedup import remove_boilerplate
from weighbridge.llm.mixing import WORD_PATTERN
from weighbridge.llm.pieces import SentencePieceTokenizer
from weighbridge.llm.queries import (
    MIX_BUDGET,
    PIECE_MODEL,
    plan_training_mix,
    tokenizer_path,
)
from weighbridge.llm.simhash import SimHash
from weighbridge.operators.columns import filter_without_pushdown
from weighbridge.sources.tables import read_table
from weighbridge.storage import release, temporary_steps

MIN_LANGUAGE_SCORE = 0.5


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, contains no letters, or matches no known language.

    The model is trained on the `lang` labels, but unlabeled documents can still be kept. If no
    document is labeled, all are dropped. Duplicate rows are either all kept or all dropped.
    """
    return LanguageIdentifier.fit(docs).keep_identified(docs, MIN_LANGUAGE_SCORE)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines shared by many sources, and drop documents left blank as a result.

    Each line is kept in the first document that contains it, so one copy of a widely duplicated
    document survives. Texts that were already null or blank, and duplicate rows, are preserved.
    """
    passthrough = struct("*").withField("text", lit("")).alias("row")
    cleaned_df = remove_boilerplate(
        docs.select("doc_id", "text", "source", passthrough), spare_first=True
    )
    text = col("text")
    is_unchanged = col("n_removed") == 0
    row = col("row").withField("text", text)
    if "n_chars" in docs.columns:
        n_chars = when(is_unchanged, col("row.n_chars")).otherwise(length(text))
        row = row.withField("n_chars", n_chars)
    filtered_df = filter_without_pushdown(
        cleaned_df, is_unchanged | text.rlike(WORD_PATTERN)
    )
    return filtered_df.select(row.alias("row")).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-ID row of each near-duplicate group. Null and blank texts form one group."""
    return SimHash(shingle_words=3, max_distance=3).deduplicate(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the training mix, emitting each row zero, one or two times.

    A null source is treated as its own source. Null and blank texts have a word count of zero.
    """
    return plan_training_mix(docs).apply(docs, MIX_BUDGET)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and return `doc_id`, `ids`, `n_tokens` and the decoded text's SHA-256.

    A null or empty text encodes to just the EOS token. Rows repeated by the mix stay repeated.
    """
    tokenizer = SentencePieceTokenizer.from_file(tokenizer_path(PIECE_MODEL))
    return tokenizer.encode(docs, and_decode=True).select(
        "doc_id",
        "ids",
        size("ids").cast("long").alias("n_tokens"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", remove_shared_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("sentencepiece_coding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, keeping each output as Parquet until the next is written."""
    docs = read_table(spark, sf_dir, "documents", spread=True)
    for _, stage in STAGES:
        with temporary_steps() as materialize_result:
            result_df = materialize_result(stage(spark, docs, sf_dir))
        release(docs)
        docs = result_df
    return docs
