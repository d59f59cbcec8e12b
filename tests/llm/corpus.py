"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tapemill.sources.tables import table_path
from tests.support import create_df

# Names that could collide with the operators' output and intermediate columns.
COLLIDING_COLUMN_NAMES = (
    "kept keep_id size shard slot score epoch weight position offset id hash row node label salt digest _salt _digest"
    " _key _bin _block _plan _found _rank _id _copy ambiguous stowed_0 odd.name"
).split()


def random_words(
    num_words: int, seed: object, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    ]


def random_text(
    num_words: int, seed: object, alphabet: str = "abcdefghijklmnop"
) -> str:
    return " ".join(random_words(num_words, seed, alphabet))


EDGE_CASE_DOCS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "x"),
    (5, random_text(60, "twice")),
    (5, random_text(60, "twice")),
    (6, random_text(40, "one id")),
    (6, random_text(40, "two texts")),
    (None, random_text(50, "no id")),
    (None, random_text(60, "twice")),
    (-7, "naïve 数据 🙂\x00 " * 30),
    (2**62, random_text(40_000, "very long")),
]


def create_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], *extra_cols: str
) -> DataFrame:
    """Create a multi-partition DataFrame with doc_id, text, string ``extra_cols`` and all `COLLIDING_COLUMN_NAMES`."""
    docs_df = create_df(
        spark,
        ", ".join(
            ["doc_id long", "text string", *(f"{name} string" for name in extra_cols)]
        ),
        rows,
    )
    return docs_df.repartition(3).withColumns(
        {name: lit("mine") for name in COLLIDING_COLUMN_NAMES}
    )


def read_stored_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(table_path(data_dir, table), columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def run_corpus_sql(data_dir: str, statement: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.read_parquet(table_path(data_dir, table)).create_view(table)
        return connection.sql(statement).fetchall()
