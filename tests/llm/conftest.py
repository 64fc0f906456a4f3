"""Small documents that the tests make up, odd ones among them."""

from __future__ import annotations

import os
import re

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score string"


def words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def story(seed: int, n: int) -> str:
    """Made-up prose of ``n`` words without meaning, the same for the same seed."""
    out, x = [], seed * 7919 + 17
    for _ in range(n):
        x = (x * 1103515245 + 12345) % 2**31
        out.append("".join("bdfgklmnprst"[(x >> s) % 12] + "aeiou"[(x >> s + 3) % 5] for s in range(4, 4 + 5 * (1 + x // 64 % 3), 5)))
    return " ".join(out)


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    long = story(1, 120)
    shared = story(9, 30)
    texts = [
        long, long, long.replace(long.split()[60], "changed"), long.upper(), story(2, 90) + "\n" + shared + " " + story(3, 60),
        story(4, 70) + " " + shared, None, "", "  \n\t ", "one two", "One  two", "1234 5678", story(5, 6000), "é ▁ « x  y» 日本 😀 it's",
    ]
    made = [(i, t, "xx" if i % 3 else None, "web", 0, "kept") for i, t in enumerate(texts)]
    return made


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], DOCS)


@pytest.fixture(scope="session")
def vocabularies() -> str:
    return os.environ["TOKENIZER_DIR"]
