"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import functools
from collections.abc import Iterable
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sokolens.llm.documents import DOCUMENT_TYPES
from sokolens.llm.queries import VOCABULARY_FILE, get_equivalent_sql
from sokolens.llm.tokenizer import tokenizer_file
from tests.samples import make_arrow_table

SYLLABLES = "ka lo mi ne su ta ri bo de fu ga hi jo ku pe zé".split()

# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = """key row text_hash size draw copies budget kept n_words measures n_lines n_dropped cuts digest set_id pool
    start ids found gaps words paragraph family candidate features score planned threshold part first""".split()


def prose(seed: int, num_words: int) -> str:
    rng = Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES, k=4)) for _ in range(num_words))


LONG_TEXT = "\n".join(prose(seed, 100) for seed in range(9000, 9600))

EDGE_CASE_DOCUMENTS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c "),
    (9004, "one"),
    (
        9005,
        "\nÉcole  ÉCOLE\u00a0école\u2028\N{FIRE} a\x00b \x00 \u0301 <|endoftext|> it's\x1c\x85 ΟΔΟΣ\n",
    ),
    (9006, LONG_TEXT),
    (-(2**63), prose(1, 70)),
    (2**63 - 1, prose(2, 70)),
]

# Rows that would violate a primary key: null ids, duplicate rows, and one id with different texts.
NULL_AND_DUPLICATE_ID_DOCUMENTS = [
    (None, prose(3, 60)),
    (None, None),
    (77, prose(4, 60)),
    (77, prose(4, 60)),
    (77, prose(5, 60)),
]


def make_documents_table(rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table of documents from (doc_id, text[, source]) tuples. Other columns are null."""
    return make_arrow_table(
        DOCUMENT_TYPES, [dict(zip(("doc_id", "text", "source"), row)) for row in rows]
    )


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame with three partitions and extra columns to expose name collisions."""
    extra_columns = {
        name: F.lit("mine") for name in [*COLLIDING_COLUMN_NAMES, "odd.name"]
    }
    return (
        spark.createDataFrame(make_documents_table(rows))
        .repartition(3)
        .withColumns(extra_columns)
    )


def run_reference_sql(name: str, table: pa.Table) -> pa.Table:
    with duckdb.connect() as connection:
        return (
            connection.register("documents", table)
            .sql(get_equivalent_sql(name))
            .to_arrow_table()
        )


@functools.cache
def _load_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file(name))


@functools.cache
def token_ids(text: str | None, vocabulary: str = VOCABULARY_FILE) -> list[int]:
    """Encode the full text with the tokenizers library and return its token ids."""
    return _load_tokenizer(vocabulary).encode(text or "", add_special_tokens=False).ids


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
