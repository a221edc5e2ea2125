"""Synthetic text generators and helpers for loading test data into Spark and DuckDB."""

from __future__ import annotations

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordermill.definitions import load_definition

DOCUMENTS_SCHEMA = "doc_id long, text string"
PAGES_SCHEMA = "page_id long, url string, html string"

# Column names that the operators use internally.
_CONFLICTING_COLUMNS = (
    "bucket count digest draw dropped_id group hash host key kept label lane language node rank"
    " root rule score size start uri vector weight"
).split()


def table(
    spark: SparkSession, ddl: str, rows: Iterable[tuple], parts: int = 3
) -> DataFrame:
    """Create a repartitioned DataFrame with extra columns that collide with internal names."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    df = spark.createDataFrame(pa.Table.from_pylist(records, schema)).repartition(parts)
    return df.withColumns(dict.fromkeys(_CONFLICTING_COLUMNS, lit("clash")))


def random_text(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    """Generate space-separated random words from the given alphabet."""
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(1, 9))) for _ in range(num_words)
    )


def read_sample_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as tuples, without using Spark."""
    rows = pq.read_table(
        f"{data_dir}/{name}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    """Run the named SQL definition in DuckDB against the corpus tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_name in ("documents", "pages"):
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return pa.table(connection.sql(load_definition(name)))


def split_words(text: str | None) -> list[bytes]:
    """Split text on ASCII whitespace into UTF-8 encoded words."""
    return (text or "").encode().split()


def find_true_ranges(flags: list[bool]) -> list[dict[str, int]]:
    """Return the half-open index range of each maximal run of true flags."""
    padded = [False, *flags, False]
    boundaries = [i for i in range(len(flags) + 1) if padded[i] != padded[i + 1]]
    return [
        {"start": start, "stop": stop}
        for start, stop in zip(boundaries[::2], boundaries[1::2])
    ]


def normalize_rows(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Return rows as deterministically sorted tuples for order-independent comparison."""
    if isinstance(rows, DataFrame):
        rows = (tuple(row.values()) for row in rows.toArrow().to_pylist())
    return sorted(rows, key=repr)


def make_overlapping_docs(
    seed: int, passage_words: int
) -> list[tuple[int | None, str | None]]:
    """Generate documents with shared passages, including one very frequent one, plus edge cases."""
    rng = random.Random(seed)
    passages = [
        random_text(rng, rng.randint(passage_words - 2, 2 * passage_words))
        for _ in range(12)
    ]
    frequent_passage = random_text(rng, 2 * passage_words, "aéß漢🙂")
    texts: list[str | None] = []
    for _ in range(150):
        parts = [random_text(rng, rng.randint(0, passage_words))]
        parts += rng.sample(passages, rng.randint(0, 2))
        parts += [frequent_passage] * (rng.random() < 0.4) + [random_text(rng, 3)]
        rng.shuffle(parts)
        texts.append(rng.choice([" ", "\n", " \t "]).join(parts))
    repeated_passage = random_text(rng, 2 * passage_words)
    long_text = random_text(rng, 70_000)
    texts += [
        None,
        "",
        " \n",
        "short",
        "short",
        texts[3],
        f"{repeated_passage} {repeated_passage}",
        "\0" * 300,
    ]
    texts += [
        "a" * 9_000,
        "a" * 60,
        "b " * 5_000,
        "x y z " * 400,
        "y z\tx " * 20,
        "\0" * 55,
    ]
    texts += [
        long_text,
        long_text[200_000:203_000],
        passages[0].upper(),
        passages[1].replace(" ", "\x0b"),
    ]
    ids = rng.sample(range(-100, 10_000), len(texts))
    duplicate_id_text = random_text(rng, 2 * passage_words)
    return [
        *zip(ids, texts),
        (2**62, texts[5]),
        (None, texts[7]),
        (-500, duplicate_id_text),
        (-500, duplicate_id_text),
    ]
