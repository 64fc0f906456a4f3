"""Document ranking against a plain scoring of every pair."""

from __future__ import annotations

import math
import re
from collections import Counter

from formsight.llm import lexical_search
from tests.llm.conftest import story

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text: str | None) -> Counter:
    return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER)))


def ranked(docs: list[tuple], items: set[tuple], k: int) -> Counter:
    counted = [(i, terms(text)) for i, text in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    out = Counter()
    for item, text in items:
        hits = []
        for i, have in counted:
            score = 0
            for term, times in terms(text).items():
                if have[term]:
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(term in c for _, c in counted) + 1)))
                    m = 75 + 25 * have.total() * n_docs // n_terms
                    score += times * weight * (10**9 * have[term] // (1000 * have[term] + 12 * m))
            if score:
                hits.append((-score, i))
        out.update((item, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(hits)[:k]))
    return out


def test_equals_scoring_every_pair(spark, rows, monkeypatch):
    texts = [(r[0], r[1]) for r in rows] + [(100 + i, f"{story(i % 7, 20)} {story(i, 5 + i % 9)}") for i in range(60)]
    items = [(i, f"{story(i % 9, 12)} {story(i % 5, 3).upper()}") for i in range(30)] + [(50, None), (51, ""), (52, "日本 x"), (None, story(3, 8)), (1, "?!"), (2, "zzz9")]
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(3)
    queries = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    want = ranked(texts, set(items), 4)
    assert Counter(map(tuple, lexical_search.rank_documents(docs, queries, 4).collect())) == want
    # Several blocks of queries, scores to beat from a first search, and deep trees.
    for name, value in {"BLOCK_QUERIES": 10, "FIRST_DOCUMENTS": 20, "TREE_DOCUMENTS": 16, "FAN_OUT": 2}.items():
        monkeypatch.setattr(lexical_search, name, value)
    assert Counter(map(tuple, lexical_search.rank_documents(docs, queries, 4).collect())) == want


def test_bounds_rule_most_pairs_out():
    import numpy as np
    import pyarrow as pa

    # Forty groups of texts with words of their own; each query asks for one group.
    texts = [" ".join(story(900 + g, 30).split()[k % 5 :]) for g in range(40) for k in range(25)]
    found, sizes = lexical_search.terms_of(pa.array(texts))
    codes = found.dictionary_encode()
    keys = np.unique(np.repeat(np.arange(len(texts)), sizes) * len(codes.dictionary) + codes.indices.to_numpy())
    row, code = np.divmod(keys, len(codes.dictionary))
    documents = lexical_search.Vectors(np.searchsorted(row, np.arange(len(texts) + 1)), code, np.ones(len(code), np.int64))
    search = lexical_search.Search(documents.take(np.arange(0, 1000, 25)), len(codes.dictionary), 5, np.zeros(40, np.int64))
    search.add(np.arange(1000), documents)
    search.scored = 0
    search.add(np.arange(1000), documents)
    assert search.scored < 0.2 * 40 * 1000


def test_empty_tables(spark, empty):
    items = spark.createDataFrame([(1, story(1, 9))], "item_id long, text string")
    assert lexical_search.rank_documents(empty, items).count() == 0
    assert lexical_search.rank_documents(items.withColumnRenamed("item_id", "doc_id"), items.limit(0)).count() == 0
