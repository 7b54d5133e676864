import itertools
import random
import string
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, create_df, generate_text, write_tables
from tests.support import collect_multiset, collect_dicts, count_shuffled_rows
from weighbridge.llm import queries
from weighbridge.llm.id_table import TokenIdCache, unpack_ids
from weighbridge.llm.planes import BIT_PLANES, BYTE_PLANES
from weighbridge.llm.queries import WORD_TOKENIZER, tokenizer_path
from weighbridge.llm.text_encoder import TextEncoder
from weighbridge.llm.token_file import TokenFileReader, TokenFileWriter
from weighbridge.llm.token_store import TokenStore
from weighbridge.storage import materialize


def reference_token_ids(texts, tokenizer_name=WORD_TOKENIZER):
    tokenizer = Tokenizer.from_file(str(tokenizer_path(tokenizer_name)))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def build_token_file(ids, plane_bits):
    stream = pa.BufferOutputStream()
    writer = TokenFileWriter(stream, 100, plane_bits)
    for doc_id, doc_tokens in enumerate(np.split(ids, [0, 7, 300, 350])):
        writer.append(pa.array([doc_id]), np.array([len(doc_tokens)]), doc_tokens)
    writer.finish()
    return stream.getvalue().to_pybytes()


def test_sample_corpus_round_trip_matches_reference_tokenizer(spark, sample_dir):
    docs = (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pydict()
    )
    ids = [
        np.array([*doc_tokens, 1], "<u4")
        for doc_tokens in reference_token_ids(docs["text"])
    ]
    lengths = list(map(len, ids))
    offsets = itertools.accumulate(lengths, initial=0)
    expected = zip(docs["doc_id"], offsets, lengths, map(zlib.crc32, ids))
    assert collect_multiset(queries.token_planes(spark, sample_dir)) == dict.fromkeys(
        expected, 1
    )


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_edge_case_texts_match_reference_tokenizer(name):
    encode = TextEncoder.from_file(tokenizer_path(name)).start()
    for texts in (EDGE_CASE_TEXTS, [None], [generate_text(0), *EDGE_CASE_TEXTS]):
        assert encode(pa.array(texts, pa.string())).to_pylist() == reference_token_ids(
            texts, name
        )


def test_fast_paths_match_reference_tokenizer_on_random_text():
    rng = random.Random(0)
    unicode_chars = "".join(map(chr, range(0x2200)))
    alphabets = [
        unicode_chars,
        unicode_chars[:0x250],
        string.printable,
        "aAsSéΣİ'.!<|> \u0301",
    ]
    texts = [
        " ".join("".join(rng.choices(alphabet, k=rng.randint(1, 5))) for _ in range(40))
        for alphabet in alphabets * 250
    ]
    encode = TextEncoder.from_file(tokenizer_path(WORD_TOKENIZER)).start()
    assert encode(pa.array(texts)).to_pylist() == reference_token_ids(texts)


def test_cache_tokenizes_each_word_once_until_full():
    cache_misses = []

    def tokenize(words):
        cache_misses.extend(words)
        return [[70_000 * byte for byte in word] for word in words]

    cache = TokenIdCache(tokenize, 10**6, max_bytes=400)
    for words in ([b"\1", b""], [b"\2\3", b"\1"], [b"\1", b"\2\3"]):
        ids = unpack_ids(cache.look_up(words), 10**6).to_pylist()
        assert ids == [[70_000 * byte for byte in word] for word in words]
    assert cache_misses == [b"\1", b"", b"\2\3", b"\2\3"]


@pytest.mark.parametrize("plane_bits", [BIT_PLANES, BYTE_PLANES])
@pytest.mark.parametrize("limit", [1, 50_000, 2**32])
def test_reads_arbitrary_token_ranges(plane_bits, limit):
    ids = np.random.default_rng(0).integers(limit, size=1_003).astype("<u4")
    reader = TokenFileReader(pa.BufferReader(build_token_file(ids, plane_bits)))
    assert reader.documents()["n_tokens"].to_pylist() == [0, 7, 293, 50, 653]
    for start, stop in [(0, 1_003), (0, 0), (99, 101), (100, 200), (950, 1_003)]:
        assert reader.ids(start, stop).tolist() == ids[start:stop].tolist()


def test_detects_truncated_and_corrupted_files():
    # The files are deliberately truncated and corrupted.
    content = build_token_file(np.arange(1_000, dtype="<u4"), BYTE_PLANES)
    with pytest.raises(ValueError, match="complete"):
        TokenFileReader(pa.BufferReader(content[:-1]))
    with pytest.raises(zstandard.ZstdError):
        TokenFileReader(pa.BufferReader(content[:40] + b"\xff" + content[41:])).ids(
            0, 10
        )


def test_stores_edge_case_rows_in_order_across_files(spark, folder):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(0, 60_000)]),
        *[(20, "same")] * 30,
        (None, "last"),
    ]
    store = TokenStore(folder / "a b")
    encoder = TextEncoder.from_file(tokenizer_path(WORD_TOKENIZER))
    store.write(
        materialize(create_df(spark, rows[::-1])),
        encoder,
        7,
        BIT_PLANES,
        ids_per_block=1_000,
    )

    expected = [[*ids, 7] for ids in reference_token_ids(text for _, text in rows)]
    stored_rows = collect_dicts(store.read().orderBy("start"))
    assert [row["doc_id"] for row in stored_rows] == [doc_id for doc_id, _ in rows]
    assert [
        np.frombuffer(row["ids"], "<u4").tolist() for row in stored_rows
    ] == expected
    assert store.ids(3, 10**9).tolist() == list(itertools.chain(*expected))[3:]
    assert store.files().count() > 4
    with pytest.raises(FileExistsError):
        store.write(create_df(spark, rows), encoder, 7)


def test_range_partitioned_input_is_not_shuffled(spark, folder):
    descending_df = spark.range(999, -1, -1, 10).selectExpr(
        "id AS doc_id", "string(id) AS text"
    )
    encoder = TextEncoder.from_file(tokenizer_path(WORD_TOKENIZER))
    unshuffled_store = TokenStore(folder / "in_place")
    shuffled_store = TokenStore(folder / "shuffled")
    assert (
        count_shuffled_rows(
            spark, lambda: unshuffled_store.write(descending_df, encoder, 1)
        )
        < 50
    )
    shuffled_store.write(descending_df.repartition(10), encoder, 1)
    assert collect_multiset(unshuffled_store.read()) == collect_multiset(
        shuffled_store.read()
    )
    assert (
        unshuffled_store.ids(0, 4_000).tolist() == shuffled_store.ids(0, 4_000).tolist()
    )


def test_empty_input_creates_empty_store_and_missing_store_raises(
    spark, tmp_path, folder
):
    assert not collect_multiset(queries.token_planes(spark, write_tables(tmp_path)))
    with pytest.raises(FileNotFoundError):
        TokenStore(folder / "unwritten").read()
