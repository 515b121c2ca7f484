"""Helpers for building small document tables in tests. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "  Two  spaces,\ttab\r\nand a line end \n",
    "It's 1234 o'clock; we'll've DONE it!!! ...",
    "naïve café ́alone ΟΔΥΣΣΕΥΣ İstanbul straße ǅ K",
    "no break em space 　wide \u0085next   \x1cfile ​zero",
    "日本語のテキスト 😀👩‍👩‍👧 \U0010ffff �",
    "nul\x00inside \x00 \x00\x00 a\x00",
    "<|endoftext|> a<|startoftext|>b <|ENDOFTEXT|> <s> </s> <unk> <0x41>",
    "mark▁inside ▁ lone▁ ▁▁ x",
    "sixteen_bytes_16 sixteen_bytes_16x eight_by eight_byt",
    "z" * 3000 + " " * 70 + "-" * 500,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row size count key cell piece pieces word bits carried whole label node token identity sketch a.b".split()


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Create a DataFrame with ``doc_id`` and ``text`` columns. IDs default to a sequence starting at 0."""
    rows = enumerate(texts) if ids is None else zip(ids, texts, strict=True)
    return spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)


def with_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add ``CONFLICTING_COLUMNS`` and ``output_columns``, all set to ``"extra"``, to test for name collisions."""
    return df.withColumns(
        dict.fromkeys([*CONFLICTING_COLUMNS, *output_columns], F.lit("extra"))
    )


def random_words(rng: random.Random, count: int) -> list[str]:
    return [f"w{rng.randrange(10**9)}" for _ in range(count)]


def ascii_words(text: str | None) -> list[bytes]:
    """Tokenize text in pure Python, using ``bytes`` so that lowercasing and splitting are ASCII-only."""
    return (text or "").encode().lower().split()
