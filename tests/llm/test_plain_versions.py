"""Personal data, text statistics and benchmark passages against plain one-text-at-a-time versions."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from formsight.llm import decontamination, pii, quality_rules
from tests.llm.conftest import story, words


@pytest.fixture(scope="module")
def table(spark, small_dir):
    """The stored documents, with made-up odd ones: no text, no words, and a very long text."""
    stored = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text", "lang", "source")
    long = story(7, 60_000) + "\n# jo@mail.example +1 (017) 555-7713 | 10.0.0.1\n" * 3
    odd = [(10**9, None, None, None), (10**9 + 1, "", "xx", None), (10**9 + 2, " \n\n ", None, "web"), (10**9 + 3, long, "xx", "web")]
    return stored.union(spark.createDataFrame(odd, stored.schema)).cache()


def plain_personal_data(text: str) -> list[tuple[str, int, int]]:
    def luhn(digits: str) -> bool:
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return sum(d // 10 + d % 10 for d in doubled) % 10 == 0

    def digits(found: re.Match) -> str:
        return "".join(c for c in found[0] if c in "0123456789")

    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    return [(kind, *m.span()) for kind, (form, right) in kinds.items() for m in re.finditer(form, text) if right(m)]


def test_personal_data_by_form(table):
    made = random.Random(3)
    for _ in range(20_000):
        text = "".join(made.choices("a1234567890@.+- (%é\n", weights=[3, *[2] * 10, 4, 4, 2, 2, 2, 1, 1, 1, 1], k=made.randrange(60)))
        assert pii.find_by_form(text) == plain_personal_data(text), text
    texts = {r["doc_id"]: r["text"] or "" for r in table.select("doc_id", "text").collect()}
    got = {r["doc_id"]: [tuple(s) for s in r["forms"]] for r in pii.find_personal_data(table).collect()}
    assert got == {i: plain_personal_data(text) for i, text in texts.items()}
    assert len(got[10**9 + 3]) == 9


def plain_statistics(text: str) -> tuple[int, ...]:
    w = words(text)
    windows = Counter(zip(w, w[1:], w[2:]))
    repeated = {i + k for i, window in enumerate(zip(w, w[1:], w[2:])) if windows[window] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if words(line)]
    return len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)


def test_statistics_of_texts(table):
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    for row in quality_rules.text_statistics(table).join(table.select("doc_id", F.col("text").alias("whole")), "doc_id").collect():
        assert tuple(row[n] for n in names) == plain_statistics(row["whole"] or ""), row["doc_id"]


def test_benchmark_passages(spark, table, small_dir):
    def shingles(text: str | None) -> set:
        w = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return set(zip(*(w[k:] for k in range(5))))

    long = story(7, 60_000).split()
    items = spark.read.parquet(f"{small_dir}/benchmark.parquet").select("item_id", "text")
    # Items from the long text: whole, with words lost at the end, and mostly changed.
    made = [(10**9, " ".join(long[50_000:50_090])), (10**9 + 1, " ".join(long[70:100] + ["new"] * 5)), (10**9 + 2, " ".join(long[70:90] + ["new"] * 30))]
    items = items.union(spark.createDataFrame(made, items.schema))
    sets = {r["item_id"]: shingles(r["text"]) for r in items.collect()}
    want = {}
    for row in table.collect():
        held = shingles(row["text"])
        for item, wanted in sets.items():
            if wanted and len(wanted & held) >= 0.75 * len(wanted):
                want[row["doc_id"], item] = len(wanted & held) / len(wanted)
    got = {(r["doc_id"], r["item_id"]): r["contained"] for r in decontamination.contaminated(table, items).collect()}
    assert got == pytest.approx(want) and {item for doc, item in got if doc == 10**9 + 3} >= {10**9, 10**9 + 1}
