import random
import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash

from tests.llm.brute_force import connected_component_ids
from tests.llm.corpus import EDGE_CASE_TEXTS, create_df, generate_text, write_tables
from tests.support import collect_multiset
from weighbridge.llm import queries
from weighbridge.llm.hamming import find_hamming_edges
from weighbridge.llm.simhash import SimHash


def plain_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), seed=42):064b}"
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join(str(int(2 * bits.count("1") > len(hashes))) for bits in zip(*hashes)),
        2,
    )


def brute_force_groups(fingerprints, max_distance):
    fingerprints = np.array(fingerprints, np.uint64)
    return connected_component_ids(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    )


def assert_matches_brute_force(spark, data_dir):
    docs = pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id").to_pydict()
    doc_ids = docs["doc_id"]
    fingerprints = list(map(plain_fingerprint, docs["text"]))
    group_ids = [
        doc_ids[component_id] for component_id in brute_force_groups(fingerprints, 3)
    ]
    expected = zip(
        doc_ids, (f"{fingerprint:016x}" for fingerprint in fingerprints), group_ids
    )
    assert collect_multiset(
        queries.simhash_near_dedup(spark, data_dir)
    ) == dict.fromkeys(expected, 1)


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    assert_matches_brute_force(spark, sample_dir)


def test_edge_case_and_long_texts_match_brute_force(spark, tmp_path):
    long_text = generate_text(0, 50_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d",
        "TWO\twords",
        long_text,
        f"{long_text} postscript",
    ]
    assert_matches_brute_force(
        spark, write_tables(tmp_path, documents=enumerate(texts))
    )


@pytest.mark.parametrize(
    ("max_distance", "variants_per_shard"),
    [(3, 10**7), (3, 60_000), (2, 10**7), (1, 10**7)],
)
def test_hamming_edge_components_match_brute_force(
    spark, max_distance, variants_per_shard
):
    rng, fingerprints = random.Random(0), set()
    for _ in range(60):
        fingerprint = rng.getrandbits(64)
        for _ in range(8):
            fingerprint ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, 5))
            )
            fingerprints.add(fingerprint)
    dense_cluster = (
        sum(1 << bit for bit in rng.sample(range(12, 64, 3), 4)) for _ in range(200)
    )
    fingerprints = sorted({*fingerprints, *dense_cluster, 0, 7, 2**64 - 1, 2**61 - 1})
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64)

    df = spark.createDataFrame(pa.table({"fingerprint": signed_fingerprints}))
    adjacency = np.zeros((len(fingerprints), len(fingerprints)), bool)
    for src, dst in collect_multiset(
        find_hamming_edges(df, max_distance, variants_per_shard)
    ):
        adjacency[signed_fingerprints == src, signed_fingerprints == dst] = True
    assert connected_component_ids(adjacency | adjacency.T) == brute_force_groups(
        fingerprints, max_distance
    )


def test_deduplicate_keeps_one_row_per_group(spark):
    text = generate_text(1, 3_000)
    other_text = generate_text(2)
    rows = [(9, text), (5, f"{text} end"), (5, f"{text} end"), (None, text.upper())]
    rows += [
        (5, other_text),
        (None, generate_text(3)),
        (None, generate_text(3)),
        (8, None),
        (6, " "),
    ]
    docs = create_df(spark, rows)
    deduplicated_df = SimHash().deduplicate(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    expected = [(5, f"{text} end"), (5, other_text), (None, generate_text(3)), (6, " ")]
    assert collect_multiset(deduplicated_df, "doc_id", "text") == dict.fromkeys(
        expected, 1
    )


def test_empty_input_returns_no_groups(spark, tmp_path):
    assert not collect_multiset(
        queries.simhash_near_dedup(spark, write_tables(tmp_path))
    )
