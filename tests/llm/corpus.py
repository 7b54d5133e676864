"""Helpers for building small synthetic test corpora."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
EMBEDDINGS = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
)
PAGES = pa.schema({"page_id": pa.int64(), "url": pa.string(), "html": pa.string()})
LABELS = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
SCHEMAS = {
    "documents": DOCUMENTS,
    "embeddings": EMBEDDINGS,
    "pages": PAGES,
    "labels": LABELS,
}

# Names that collide with columns the operators create.
CONFLICTING_COLUMNS = """
    row doc lines cut n_lines site node keeper count copies pool lot size weight budget score
    predicted lang_pred ids decoded block shard cell length rank digest payload page origin batch
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f ",
    "One",
    "two Words",
    "  runs   of" + " " * 40 + "spaces ",
    "▁marked▁ ▁▁ text\r\n with\n\n breaks \r",
    "ÉCOLE é ́a ΟΔΟΣ İ ﬁ Ａ 中文 🙂 no break　wide \x00 \x1f \x85",
    "It's 12,345.6 <|endoftext|> and </s> <unk>... don't!",
    "1234 ... !!!",
    "x" * 5_000,
]


def table(rows, schema=DOCUMENTS):
    """Build an Arrow table from tuples, filling missing trailing columns with nulls."""
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def create_df(spark, rows, schema=DOCUMENTS):
    """Build a DataFrame from tuples, appending `CONFLICTING_COLUMNS` to expose name collisions."""
    arrow_table = table(rows, schema)
    for name in CONFLICTING_COLUMNS:
        arrow_table = arrow_table.append_column(
            name, pa.array(["mine"] * len(arrow_table), pa.string())
        )
    return spark.createDataFrame(arrow_table)


def write_tables(path, **rows_by_table):
    for name, schema in SCHEMAS.items():
        pq.write_table(
            table(rows_by_table.get(name, []), schema), path / f"{name}.parquet"
        )
    return str(path)


def generate_text(seed, n_words=80, syllables="th e an in er on re ing ed st ha ou"):
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4))) for _ in range(n_words)
    )
