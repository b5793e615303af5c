"""Builders for small test corpora. All texts, credentials and benchmark items are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

# Column names the operators use internally, added to the inputs to expose name collisions.
CONFLICTING_COLUMN_NAMES = """
    word bits key block line lines dropped digest listed_id stays position total row shard slot
    size start end spans data score strength accepted fingerprint contaminated words pool ids
    text_hash listed_hash component keep_id
""".split()
_SYLLABLES = "an el in or ur ba ke mi so tu ré ñi".split()
_STOP_WORDS = "the of and a to in".split()


def make_prose(seed: int | str, n_words: int = 120) -> str:
    """Generate deterministic pseudo-random sentences that differ for each seed."""
    rng = random.Random(seed)
    words = [
        (
            rng.choice(_STOP_WORDS)
            if position % 3 == 1
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        for position in range(n_words)
    ]
    sentences = [" ".join(words[start : start + 9]) for start in range(0, n_words, 9)]
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def make_low_quality_text(seed: int) -> str:
    """Generate text degraded in one of three ways, selected by the seed."""
    words = make_prose(f"junk {seed}").split()
    variants = [
        "!! ".join(words).upper(),
        "### ".join(words),
        " ".join(sorted(words[:3] * 40)),
    ]
    return variants[seed % 3]


BENCHMARK_ROWS = [
    *[(item_id, make_prose(f"item {item_id}", 30)) for item_id in (2, 10, 9)],
    (11, make_prose("item 2", 30)),
    (12, "Two words"),
    (12, "la " * 20),
    (13, "?!"),
    (14, ""),
    (15, None),
]


def edge_case_texts() -> dict[int, str | None]:
    """Return null, empty and very long texts, duplicates, ties, and matches for every operator."""
    shared_text = make_prose("shared", 90)
    footer = "Subscribe now to read all of the articles here, É"
    long_text = "\n".join(make_prose(f"long {line}", 800) for line in range(230))
    texts = [
        *[
            None,
            None,
            "",
            " \t\r\n\v\f",
            "\n\n",
            "x",
            "one two three",
            "\x00\x1c \x7f",
            "é" * 500,
        ],
        *[make_prose(1)] * 3,
        make_prose(1).replace(" ", " \t\n"),
        make_prose(1).upper(),
        *[make_prose(2, 900) + f" edit {edit}" for edit in range(4)],
        *[
            f"{make_prose(3 + i, 40)}\n {footer}\t\n{shared_text} {make_prose(20 + i, 30)}"
            for i in range(5)
        ],
        f"{footer.upper()}\r\n{footer}\n{footer.lower()}",
        f"{long_text} {shared_text} token={'0f' * 20}\n{footer}\nMIT license {BENCHMARK_ROWS[0][1]}",
        "ab" * 3_000,
        "la " * 500,
        "z" * 400,
        "y" * 401,
        f"{make_prose(30, 10)} {BENCHMARK_ROWS[1][1].upper()} -- TWO,words! {BENCHMARK_ROWS[2][1]}",
        f"{make_prose(31, 700)} {BENCHMARK_ROWS[0][1]}",
        "😀 Password : 'hunter2!' token=token: abcdefgh, API_KEY=short apikey\"=\"a/b+c=d",
        f"İ K toKen=abcdefg AKIA{'Q7' * 8} AKIA{'Q' * 15} {'a' * 23} {'9' * 24}F",
        "CC-BY cc by, Apache\nLicense; GNU general PUBLIC license; émit license; mit license",
        "it's  \n\n  we'll  　x <|endoftext|> 12 345\n \n",
    ]
    ids = [-(2**63), -1, *range(0, 64 * len(texts), 37)][: len(texts) - 1] + [2**63 - 1]
    random.Random(1).shuffle(ids)
    return dict(zip(ids, texts, strict=True))


def build_documents_table(rows: Iterable[tuple]) -> pa.Table:
    """Build a documents table from ``(doc_id, text)`` rows.

    Adds partly null metadata columns and one column per name in ``CONFLICTING_COLUMN_NAMES``.
    """
    rows = list(rows)
    texts = [text for _, text in rows]
    non_null_ids = [doc_id or 0 for doc_id, _ in rows]
    return pa.table(
        {
            "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
            "text": pa.array(texts, pa.string()),
            "lang": pa.array(
                [["en", "de", None][doc_id % 3] for doc_id in non_null_ids], pa.string()
            ),
            "source": pa.array(
                [[None, "web"][doc_id % 2] for doc_id in non_null_ids], pa.string()
            ),
            "n_chars": pa.array(
                [len(text) if text else None for text in texts], pa.int64()
            ),
            **{
                name: pa.array([name] * len(rows), pa.string())
                for name in CONFLICTING_COLUMN_NAMES
            },
        }
    )


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(build_documents_table(rows))


def _build_arrow_table(rows: Iterable[tuple], **column_types: pa.DataType) -> pa.Table:
    records = [dict(zip(column_types, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, pa.schema(column_types))


def build_benchmark_table(items: Iterable[tuple]) -> pa.Table:
    return _build_arrow_table(items, item_id=pa.int64(), text=pa.string())


def build_labels_table(labels: Iterable[tuple]) -> pa.Table:
    return _build_arrow_table(labels, doc_id=pa.int64(), quality=pa.int32())


def write_corpus(corpus_dir: Path, documents=(), benchmark=(), labels=()) -> str:
    """Write the documents, benchmark and labels tables to ``corpus_dir`` as Parquet."""
    pq.write_table(build_documents_table(documents), corpus_dir / "documents.parquet")
    pq.write_table(build_benchmark_table(benchmark), corpus_dir / "benchmark.parquet")
    pq.write_table(build_labels_table(labels), corpus_dir / "labels.parquet")
    return str(corpus_dir)


def read_pairs(corpus_dir: str, table_name: str) -> list[tuple]:
    """Read the first two columns of a table as a list of pairs."""
    first, second = pq.read_table(f"{corpus_dir}/{table_name}.parquet").columns[:2]
    return list(zip(first.to_pylist(), second.to_pylist(), strict=True))
