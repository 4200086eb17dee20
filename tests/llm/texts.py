"""Helpers for building synthetic test documents."""

import re
import string
from random import Random

import pyarrow as pa

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_TYPES = {"doc_id": pa.int64(), "item_id": pa.int64()}


def random_text(seed, n_words: int, alphabet: str = "abcdefghijklmnoprstuvé") -> str:
    """Generate random words from a vocabulary large enough that different seeds share no phrase."""
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(n_words)
    )


def replace_words(text: str, *positions: int, mark: str = "changed") -> str:
    """Replace the word at each given position with `mark` followed by that position."""
    return " ".join(
        f"{mark}{pos}" if pos in positions else word
        for pos, word in enumerate(text.split())
    )


def table(spark, rows, columns=("doc_id", "text")):
    schema = pa.schema({name: _TYPES.get(name, pa.string()) for name in columns})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(columns, row)) for row in rows], schema)
    )


def with_clashing_columns(df, *names: str):
    """Add columns whose names may collide with an operator's internal columns."""
    return df.selectExpr(
        "*",
        *(
            f"'own' AS `{name}`"
            for name in (*names, "row", "key", "variant", "odd.name")
        ),
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def shingles_of(text: str | None, width: int = 5) -> list[tuple[str, ...]]:
    words = split_words(text)
    return [
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    ]


def runs_python(rows) -> bool:
    return bool(
        re.search(
            "Python|Pandas|Arrow", rows._jdf.queryExecution().executedPlan().toString()
        )
    )
