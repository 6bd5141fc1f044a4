"""Small synthetic corpora and reference implementations of word splitting and n-grams."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickodds.session import create_small_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Ünï ÜNÏ ünï nbsp 新年　快乐 🙂🙂 ΟΔΟΣ İ é \x00 nul \x1c \x85 next",
    "a\r\nb\n\nb\nb \n b\na\r",
    "x" * 70_000,
    "echo " * 400,
    "It's   <|endoftext|> <|startoftext|>we'LL... 1,000.5%  \n\n  end. ",
]
# Column names that the operators use internally for intermediate results.
CONFLICTING_COLUMNS = (
    "row lines line text_key dropped doc digest size group kept count key start nth first "
    "component_id n_words length offset sequence_id ids features paragraph host _salt _slice"
).split()
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    lengths = (rng.randint(2, 9) for _ in range(count))
    return ["".join(rng.choices("aeioubdgklmnprst", k=length)) for length in lengths]


def prose(word_count: int, seed: int) -> str:
    return " ".join(words(word_count, seed))


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def windows(sequence: list[str], size: int) -> list[tuple[str, ...]]:
    return [
        tuple(sequence[start : start + size])
        for start in range(len(sequence) - size + 1)
    ]


def make_documents(spark: SparkSession, texts: list | dict) -> DataFrame:
    """Build a multi-partition documents DataFrame with list indices or dict keys as doc_id."""
    records = list(texts.items() if isinstance(texts, dict) else enumerate(texts))
    return create_small_df(spark, records, "doc_id bigint, text string").repartition(3)


def with_edge_cases(docs: DataFrame) -> DataFrame:
    """Add a row with a null doc_id, plus null columns that collide with internal column names."""
    null_id_df = make_documents(docs.sparkSession, {None: prose(80, 0)})
    return docs.union(null_id_df).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit(None).cast("string"))
    )
