import hashlib
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import EDGE_CASE_TEXTS, create_df, generate_text, write_tables
from tests.support import collect_multiset, collect_dicts
from weighbridge.llm import queries
from weighbridge.llm.pieces import SentencePieceTokenizer
from weighbridge.llm.queries import PIECE_MODEL, tokenizer_path


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=str(tokenizer_path(PIECE_MODEL)))


@pytest.fixture(scope="module")
def tokenizer():
    return SentencePieceTokenizer.from_file(tokenizer_path(PIECE_MODEL))


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_sample_corpus_matches_sentencepiece(spark, sample_dir, library):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    assert collect_multiset(queries.sentencepiece_coding(spark, sample_dir)) == {
        (
            doc_id,
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(library.decode(ids)),
        ): 1
        for doc_id, ids in zip(
            docs["doc_id"], library.encode(docs["text"], add_eos=True)
        )
    }


@pytest.mark.parametrize(("add_end_id", "n_partitions"), [(True, 1), (False, 13)])
def test_edge_case_rows_in_small_batches_match_sentencepiece(
    spark, library, tokenizer, add_end_id, n_partitions
):
    session = spark.newSession()
    rng = random.Random(0)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 20)
    random_texts = [
        "".join(rng.choices("   ▁\n\r\tthe.é🙂", k=n % 40)) for n in range(500)
    ]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *random_texts, generate_text(0, 80_000)]),
        *[(None, "same"), (3, "same")] * 90,
    ]
    encoded_df = tokenizer.encode(create_df(session, rows), add_end_id, n_partitions)

    actual = (row.values() for row in collect_dicts(tokenizer.decode(encoded_df)))
    expected = (
        (doc_id, library.encode(text or "", add_eos=add_end_id))
        for doc_id, text in rows
    )
    assert Counter(
        (doc_id, tuple(ids), text) for doc_id, ids, text in actual
    ) == Counter(
        (doc_id, tuple(ids), library.decode(ids) or "") for doc_id, ids in expected
    )


def test_invalid_token_ids_decode_to_null(spark, library, tokenizer):
    id_lists = [[], [5, None], None, library.encode("fine"), [32_000], [], [-1]]
    df = spark.createDataFrame(enumerate(id_lists), "n int, ids array<int>").coalesce(1)
    decoded_df = tokenizer.decode(df.selectExpr("*", "0 AS decoded")).orderBy("n")
    assert [row["decoded"] for row in collect_dicts(decoded_df)] == [
        "",
        None,
        None,
        "fine",
        None,
        "",
        None,
    ]


def test_rejects_model_with_multi_word_piece(tmp_path, tokenizer):
    piece = "of▁the".encode()
    proto_entry = bytes([0x0A, len(piece) + 2, 0x0A, len(piece)]) + piece
    (tmp_path / "spanning.model").write_bytes(tokenizer.model + proto_entry)
    with pytest.raises(ValueError, match="marker"):
        SentencePieceTokenizer.from_file(tmp_path / "spanning.model")


def test_empty_input_returns_no_token_ids(spark, tmp_path):
    assert not collect_multiset(
        queries.sentencepiece_coding(spark, write_tables(tmp_path))
    )
