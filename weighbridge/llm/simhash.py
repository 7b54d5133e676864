"""Near-duplicate text detection using SimHash (Charikar, 2002) over word shingles."""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct, xxhash64

from weighbridge.llm.groups import with_group_representatives
from weighbridge.llm.hamming import find_hamming_edges
from weighbridge.llm.workers import batch_udf, configure_workers
from weighbridge.operators.joins import first_per_group, broadcast_join_if_small
from weighbridge.storage import materialize, temporary_steps


@dataclass(frozen=True)
class SimHash:
    """Groups documents (`doc_id`, `text`) whose fingerprints differ in at most `max_distance` bits.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than a
    shingle forms a single shingle. A null or blank text has fingerprint zero and is matched like
    any other. Identical fingerprints are deduplicated before the Hamming distance search.
    """

    shingle_words: int = 3
    max_distance: int = 3
    seed: int = 42

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, `fingerprint` and `component_id` (its group's smallest id).

        Duplicate rows are preserved, other columns are ignored, and empty input yields no rows.
        `component_id` is null only if every id in the group is null.
        """
        return self._with_keepers(docs).select(
            "doc.doc_id",
            "fingerprint",
            coalesce("keeper", "doc")["doc_id"].alias("component_id"),
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep exactly one row per group, choosing the smallest id and preserving all columns."""
        grouped = self._with_keepers(docs).filter(col("keeper").isNotNull())
        members = materialize(grouped.groupBy("doc", "keeper").count())
        is_representative = col("doc") == col("keeper")
        is_duplicated = col("count") > 1
        keyed = docs.select(_document_key().alias("doc"), struct("*").alias("row"))

        def join_members(condition: Column, how: str) -> DataFrame:
            return broadcast_join_if_small(
                keyed, members.filter(condition).select("doc"), ["doc"], how
            )

        unique = join_members(~is_representative | is_duplicated, "left_anti")
        duplicates = join_members(is_representative & is_duplicated, "left_semi")
        deduplicated = first_per_group(duplicates, ["doc"], [col("row").cast("string")])
        return unique.unionByName(deduplicated).select("row.*")

    def fingerprint(self, text: bytes) -> int:
        """Return the bits set in more than half of the shingles' XXH64 hashes, as a signed int."""
        words = text.lower().split()
        starts = range(min(self.shingle_words, len(words)))
        shingles = map(
            b" ".join, zip(*(itertools.islice(words, start, None) for start in starts))
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, itertools.repeat(self.seed)),
            np.uint64,
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()

    def _with_keepers(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc`, `fingerprint` and group representative (`keeper`).

        `keeper` is null for rows with no exact or near duplicates.
        """
        configure_workers(docs.sparkSession)

        @batch_udf("long")
        def compute_fingerprints(texts: pa.Array) -> pa.Array:
            return pa.array(
                [self.fingerprint(text or b"") for text in texts.to_pylist()], "int64"
            )

        node = compute_fingerprints(col("text").cast("binary")).alias("node")
        with temporary_steps() as materialize_result:
            fingerprints = materialize_result(
                docs.select(_document_key().alias("doc"), node)
            )
            nodes = materialize(
                fingerprints.groupBy("node").agg(
                    F.min("doc").alias("first"), count("*").alias("copies")
                )
            )
            edges = find_hamming_edges(
                nodes.selectExpr("node AS fingerprint"), self.max_distance
            )
            representatives = materialize_result(
                with_group_representatives(nodes, edges).select("node", "keeper")
            )
        return broadcast_join_if_small(
            fingerprints, representatives, ["node"], "left"
        ).withColumnRenamed("node", "fingerprint")


def _document_key() -> Column:
    """Build a key that distinguishes documents with null or duplicate ids. Null ids sort last."""
    return struct(
        col("doc_id").isNull().alias("unnamed"),
        "doc_id",
        xxhash64("text").alias("text_hash"),
    )
