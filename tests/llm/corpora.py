"""Small synthetic corpora for the tests."""

import re
from collections.abc import Iterable
from functools import cache
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spendmill.llm.tokenizing import TokenizerFile, resolve_tokenizer_path

_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()})
_SYLLABLES = "an ber ci do en fa gu hé in jo ka lü mi no or pa qua re st tion".split()

# Column names that the operators use internally.
COLLIDING_COLUMNS = """
    bucket copies count doc_key hash ids kept label length node part pool row rows score shard size
    sketch start target weight _salt
""".split()


def random_text(seed: int, num_words: int) -> str:
    rng = Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    )


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls, empty and long texts, duplicate rows and IDs, and extreme IDs."""
    return [
        (1, random_text(1, 80), "a"),
        (1, random_text(1, 80), "a"),
        (2, None, "a"),
        (3, "", None),
        (4, " \t\n\r\v\f", "b"),
        (5, random_text(5, 60_000), "b"),
        (6, "x" * 3000, "b"),
        (7, "ΟΔΟΣ İß é ́x 語 😀 it's\x00<|endoftext|> 12\x1c\x85,3", "é"),
        (8, random_text(8, 70), None),
        (8, random_text(9, 70), "a"),
        (None, random_text(10, 90), "a"),
        (None, None, None),
        (-(2**63), random_text(11, 55), "c"),
        (2**63 - 1, random_text(12, 65), "c"),
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame of (doc_id, text[, source]) plus COLLIDING_COLUMNS."""
    table = pa.Table.from_pylist(
        [dict(zip(_SCHEMA.names, row)) for row in rows], _SCHEMA
    )
    colliding_columns = {name: F.lit("extra") for name in COLLIDING_COLUMNS}
    return spark.createDataFrame(table).withColumns(colliding_columns)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def read_tokenizer_file(name: str = "word_bpe_49k.json") -> TokenizerFile:
    return TokenizerFile.read(resolve_tokenizer_path(name))


def reference_token_ids(text: str | None, name: str = "word_bpe_49k.json") -> list[int]:
    """Return the token IDs from encoding the full text in a single tokenizer call."""
    return (
        _load_reference_tokenizer(name).encode(text or "", add_special_tokens=False).ids
    )


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()


@cache
def _load_reference_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(name))
