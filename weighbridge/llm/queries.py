"""Queries that run each corpus operator on a full table with its production settings.

The data directory holds the tables `documents`, `labels`, `embeddings` and `pages`. Tokenizer files
are loaded from the directory set in the `TOKENIZER_DIR` environment variable.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, lpad, sha2, size, substring_index

from weighbridge.llm.embedding_dedup import find_near_duplicate_vectors
from weighbridge.llm.language_id import LanguageIdentifier
from weighbridge.llm.line_dedup import remove_boilerplate
from weighbridge.llm.mixing import SourceMix, assign_cyclic_weights
from weighbridge.llm.pieces import SentencePieceTokenizer, ids_digest
from weighbridge.llm.simhash import SimHash
from weighbridge.llm.text_encoder import TextEncoder
from weighbridge.llm.token_store import TokenStore
from weighbridge.llm.top_k import quantise_to_sparse, top_k_by_inner_product
from weighbridge.llm.toxicity import ToxicityModel
from weighbridge.llm.training import assign_fold
from weighbridge.llm.warc import parse_page_id, read_warc, write_warc
from weighbridge.sources.tables import read_table
from weighbridge.storage import scratch_folder

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"

MIX_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MIX_MAX_EPOCHS = 2


def tokenizer_path(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"]) / name


def plan_training_mix(docs: DataFrame) -> SourceMix:
    """Plan a mix of 1.5 times the word count of `docs`, sampling each document at most twice."""
    return SourceMix.plan(
        docs, assign_cyclic_weights(docs, MIX_WEIGHTS), [MIX_BUDGET], MIX_MAX_EPOCHS
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the lines shared by ten or more sources from every document."""
    return remove_boilerplate(read_table(spark, data_dir, "documents"))


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every 50th vector's top 5 neighbours by inner product, quantised to steps of 1/256."""
    weights = quantise_to_sparse(col("embedding"), scale=256).alias("weights")
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", weights)
    return top_k_by_inner_product(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each vector's near-duplicate edges and group within its label, at cosine >= 0.93."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and near-duplicate group."""
    groups = SimHash().groups(read_table(spark, data_dir, "documents", spread=True))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a fifth of the labels from training."""
    docs = read_table(spark, data_dir, "documents", spread=True)
    held_out = assign_fold(5) == 0
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    model = ToxicityModel.from_documents(docs, labels)
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words each document contributes to the training mix, with its source's target."""
    docs = read_table(spark, data_dir, "documents", spread=True)
    return plan_training_mix(docs).report(MIX_BUDGET)


def token_planes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files and read back each one's offset, length and checksum."""
    store = TokenStore(scratch_folder(spark, "tokens"))
    encoder = TextEncoder.from_file(tokenizer_path(WORD_TOKENIZER))
    store.write(read_table(spark, data_dir, "documents"), encoder, end_id=1)
    return store.read().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def warc_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files with deduplicated payloads and read back record metadata."""
    archive_dir = scratch_folder(spark, "archives")
    write_warc(read_table(spark, data_dir, "pages", spread=True), archive_dir)
    return read_warc(archive_dir).select(
        parse_page_id(col("record_id")).alias("page_id"),
        "payload_bytes",
        substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        parse_page_id(col("refers_to")).alias("refers_to"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_table(spark, data_dir, "documents", spread=True)
    held_out = assign_fold(3) == 1
    model = LanguageIdentifier.fit(docs.filter(~held_out))
    return model.predict(docs).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def sentencepiece_coding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded text."""
    tokenizer = SentencePieceTokenizer.from_file(tokenizer_path(PIECE_MODEL))
    docs = read_table(spark, data_dir, "documents", spread=True)
    return tokenizer.encode(docs, and_decode=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        ids_digest(col("ids")).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
