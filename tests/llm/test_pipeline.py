from collections import Counter

from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, create_df, generate_text, write_tables
from tests.support import collect_multiset, collect_dicts
from weighbridge.llm.queries import PIECE_MODEL, tokenizer_path
from weighbridge.storage import materialize

FRENCH = "le la eau ou ai é è que ment ier"


def test_each_stage_produces_expected_output(spark):
    footer = generate_text(-1, 8)
    long_text = generate_text(-2, 30_000)
    texts = {
        n: generate_text(n) if n % 2 else generate_text(n, syllables=FRENCH)
        for n in range(120)
    }
    rows = [
        (
            n,
            f"{text}\n{footer}" if n % 5 == 0 else text,
            "en" if n % 2 else "fr",
            f"s{n % 12}",
        )
        for n, text in texts.items()
    ]
    rows += [
        rows[1],
        (200, long_text, "en", "s0"),
        (201, f"{long_text} the end", None, None),
    ]
    rows += [(202, footer, "en", "s1"), (203, "1234 ...", "en", "s1"), (204, ""), ()]
    docs, results = create_df(spark, rows), []
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1] if results else docs, "")))
    identified_df, cleaned_df, deduplicated_df, mixed_df, encoded_df = results

    assert all(result_df.dtypes == docs.dtypes for result_df in results[:-1])
    assert collect_multiset(identified_df, "doc_id") == Counter(
        [*texts, 1, 200, 201, 202]
    )
    assert collect_multiset(cleaned_df, "doc_id") == Counter([*texts, 1, 200, 201])
    assert cleaned_df.filter("n_chars = length(text)").count() == 23
    texts |= {0: rows[0][1], 200: long_text}
    assert collect_multiset(deduplicated_df, "doc_id", "text") == Counter(texts.items())
    assert set(collect_multiset(mixed_df, "doc_id").values()) <= {
        1,
        2,
    } and mixed_df.count() > len(texts)
    assert collect_multiset(mixed_df, "row", "n_lines", "score").keys() == {
        ("mine",) * 3
    }
    assert collect_multiset(encoded_df, "doc_id") == collect_multiset(
        mixed_df, "doc_id"
    )
    reference_tokenizer = SentencePieceProcessor(
        model_file=str(tokenizer_path(PIECE_MODEL))
    )
    for row in collect_dicts(encoded_df):
        assert row["ids"] == reference_tokenizer.encode(
            texts[row["doc_id"]], add_eos=True
        )


def test_line_dedup_and_mixing_accept_unfiltered_edge_case_texts(spark):
    docs = create_df(spark, enumerate(EDGE_CASE_TEXTS))
    assert collect_multiset(
        corpus_pipeline.remove_shared_lines(spark, docs, "")
    ) == collect_multiset(docs)
    assert (
        collect_multiset(corpus_pipeline.mix_sources(spark, docs, "")).keys()
        == collect_multiset(docs).keys()
    )


def test_pipeline_retains_most_of_sample_corpus(spark, sample_dir):
    doc_counts = collect_multiset(corpus_pipeline.run(spark, sample_dir), "doc_id")
    assert 700 < len(doc_counts) < 930 and 1_250 < doc_counts.total() < 1_500


def test_empty_input_returns_no_tokens(spark, tmp_path):
    assert not collect_multiset(
        corpus_pipeline.run(spark, write_tables(tmp_path)), "doc_id"
    )
