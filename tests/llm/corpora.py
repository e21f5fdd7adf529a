"""Small test corpora. All texts and their corruptions are synthetic."""

import random
import re
import string
import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
# Names that collide with the operators' internal columns, plus one that needs quoting.
COLLIDING_COLUMNS = [
    "key",
    "row",
    "found",
    "wanted",
    "Score",
    "size",
    "offset",
    "place",
    "text_sha256",
    "value",
    "a.b",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "one",
    "One two",
    "ONE TWO",
    "one two three",
    "É é İ ß ΟΔΟΣ K ǅ e\u0301 \u0301",
    "é é İ ß ΟΔΟΣ K ǅ e\u0301 \u0301",
    "no\u00a0break \u00a0 em\u2003 space\u2028 line\x85 next \x1c\x1f \x00 end ",
    "it's  we'll   they'RE 's\n\n\n x\n y \n\tz  ",
    "😀 👩\u200d👩\u200d👧 日本語の 文章 ١٢٣ 12345 ½",
    "a b c a b c a b c d\nsame\nsame\n \n \nsame \n#*$%&|<> <|endoftext|>",
    "x x x x x x",
    "Under the MIT-License; cc by, CC-BY and the GNU\nGeneral Public\tLicense. éapache license, Apache License",
    "a" * 20_001 + " " * 300 + "ab" * 3000,
]


def generate_prose(rng, num_words):
    """Generate sentences of synthetic words with a skewed frequency distribution."""
    syllables = [
        "the",
        "an",
        "or",
        "ing",
        "re",
        "st",
        "ou",
        "ble",
        "ti",
        "en",
        "sh",
        "ly",
    ]
    words = (
        "".join(rng.choices(syllables, k=rng.choice([1, 1, 2, 2, 3])))
        for _ in range(num_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1])[0] for word in words
    ).strip()


def junk(rng, num_words):
    """Generate low-quality text by corrupting prose in one of three ways."""
    corrupt = rng.choice(
        [
            lambda word: word + "###",
            lambda word: word.upper() + "!!",
            lambda word: word + " |",
        ]
    )
    return " ".join(map(corrupt, generate_prose(rng, num_words).split()))


def make_document(doc_id, text, source="web", lang="en"):
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": len(text) if text else None,
    }


def make_edge_case_documents():
    """Build documents covering edge-case texts, prose, duplicates, near-duplicates and very long text.

    Ids are unique, and about half of the documents share one source.
    """
    rng = random.Random(0)
    base_texts = [
        generate_prose(rng, rng.choice([3, 49, 50, 400])) for _ in range(40)
    ] + [junk(rng, 80) for _ in range(10)]
    long_text = generate_prose(rng, 70_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *base_texts,
        *[base_texts[0]] * 30,
        long_text,
        long_text + " more",
        None,
    ]
    sources = ["web"] * 5 + ["Web", "é", "😀", "\uffff", None]
    ids = rng.sample(range(-50, 10_000), len(texts))
    return [
        make_document(i, text, rng.choice(sources), rng.choice(["en", "de", None]))
        for i, text in zip(ids, texts)
    ]


def make_invalid_documents():
    """Build rows that violate the ``doc_id`` primary key: duplicate rows, one id with two texts, and null ids."""
    rng = random.Random(1)
    first, second, third, fourth = (generate_prose(rng, 60) for _ in range(4))
    rows = [
        (1, first),
        (1, first),
        (2, second),
        (2, third),
        (None, fourth),
        (None, fourth),
        (None, first),
        (3, None),
    ]
    return [make_document(*row) for row in rows]


def make_documents_df(spark, rows, clashing=False):
    """Build a documents DataFrame. If ``clashing``, add ``COLLIDING_COLUMNS``, each filled with its own name."""
    table = pa.Table.from_pylist(rows, DOCUMENTS_SCHEMA)
    for name in COLLIDING_COLUMNS if clashing else []:
        table = table.append_column(name, pa.array([name] * len(rows), pa.string()))
    return spark.createDataFrame(table)


def assert_extra_columns_preserved(result):
    """Assert that the result preserves the columns added by ``clashing=True`` and their values."""
    assert result.columns == DOCUMENTS_SCHEMA.names + COLLIDING_COLUMNS
    assert {tuple(row)[len(DOCUMENTS_SCHEMA) :] for row in result.collect()} == {
        tuple(COLLIDING_COLUMNS)
    }


def write_corpus(data_dir, rows, labels=()):
    """Write the documents and labels as Parquet tables in ``data_dir`` and return the directory path."""
    pq.write_table(
        pa.Table.from_pylist(rows, DOCUMENTS_SCHEMA), data_dir / "documents.parquet"
    )
    pq.write_table(
        pa.Table.from_pylist(list(labels), LABELS_SCHEMA), data_dir / "labels.parquet"
    )
    return str(data_dir)


def read_rows(data_dir, table_name="documents"):
    """Return a table's rows keyed by ``doc_id``."""
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    }


def read_texts(data_dir):
    """Return document texts keyed by ``doc_id``, replacing nulls with empty strings."""
    return {doc_id: row["text"] or "" for doc_id, row in read_rows(data_dir).items()}


def run_sql(sql, data_dir):
    """Run DuckDB SQL against the documents in a data directory and return an Arrow table."""
    with duckdb.connect() as conn:
        conn.sql(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
        return pa.table(conn.sql(sql))


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return text.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2
