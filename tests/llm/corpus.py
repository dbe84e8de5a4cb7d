"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from batchstar.sql_twins import get_reference_sql
from tests.support import make_df

COLUMNS = {"doc_id": "bigint", "text": "string", "source": "string"}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "x",
    "Two words",
    " \t\r\n\x0b\x0cgaps  of\tevery\r\nkind\x0b\x0c ",
    "no\xa0break\u2003em\x1fspace\x85next",
    "Ünïcödé ÉÈ ß İ 中文没有空格 😀😀 e\u0301 \U0010ffff",
    "nul\x00inside \x00",
    "<s> </s> <unk> ▁mark a▁b ##piece <0x41>",
]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_words(text: str | None) -> list[str]:
    return words((text or "").encode().lower().decode())


def generate_text(seed: int, n_words: int) -> str:
    """Generate a random sequence of words that is distinct for each seed."""
    rng = random.Random(seed)
    syllables = "ba ce di fo gu ha ji ké lo mu ne pi ro sa tü vi".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_replacements: int) -> str:
    """Replace `n_replacements` randomly chosen words in the text with new ones."""
    tokens = text.split(" ")
    for index in random.Random(seed).sample(range(len(tokens)), n_replacements):
        tokens[index] = f"edit{seed}x{index}"
    return " ".join(tokens)


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame from rows of id, text and optionally source."""
    return make_df(spark, COLUMNS, rows).repartition(3)


def make_numbered_documents(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    return make_documents(spark, enumerate(texts))


def collect_by_id(df: DataFrame, key: str = "doc_id") -> list[dict]:
    return df.toArrow().sort_by(key).to_pylist()


def collect_column(df: DataFrame, name: str) -> list:
    return [row[name] for row in collect_by_id(df)]


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        return pa.table(connection.sql(get_reference_sql(name)))
