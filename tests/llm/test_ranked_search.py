"""Ranked search against scoring every document, on texts made up for these tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from ledgerflow.llm.ranked_search import ranked_search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text: str | None) -> Counter:
    return Counter(TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def by_all_scores(texts: list[tuple], items: dict, top: int) -> set[tuple]:
    own = [(doc, terms(text)) for doc, text in texts]
    own = [(doc, found) for doc, found in own if found]
    count, total = len(own), sum(sum(found.values()) for _, found in own)
    holders = Counter(term for _, found in own for term in found)
    rows = set()
    for item, text in items.items():
        scored = []
        for doc, found in own:
            m = 100 - 25 + 25 * sum(found.values()) * count // total
            score = 0
            for term, times in terms(text).items():
                weight = math.floor(1000 * math.log((2 * count + 2) / (2 * holders[term] + 1)))
                score += times * weight * (1_000_000_000 * found[term] // (1000 * found[term] + 12 * m))
            if score > 0 and doc is not None:
                scored.append((-score, doc))
        rows |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:top], 1)}
    return rows


@pytest.mark.parametrize("terms_at_once", [60, 50_000])
def test_lists_equal_those_by_scores_of_all_documents(spark, terms_at_once):
    rng = random.Random(2)
    words = ["The", "é1", "it's", "a-b", "😀", "%", *(f"w{i}" for i in range(400))]
    weights = [1 / (i + 1) for i in range(len(words))]
    texts = [(doc, " ".join(rng.choices(words, weights, k=rng.randint(1, 80)))) for doc in range(900)]
    # Copies tie; one term fills a very long text.
    texts += [(doc, texts[doc % 7][1]) for doc in range(900, 960)]
    texts += [(1000, None), (1001, ""), (1002, "-- %"), (None, texts[0][1]), (1003, "w1 " * 400_000), (1004, "w9")]
    items = {i: " ".join(rng.choices(words, k=rng.randint(1, 60))) for i in range(12)}
    # More terms than one machine word has bits, a term that is nowhere, and nothing to ask for.
    items |= {20: " ".join(words * 2), 21: "nowhere", 22: "", 23: None, None: texts[3][1]}
    documents = spark.createDataFrame(texts, "doc_id long, text string").selectExpr("*", "1 rank", "2 item_id").repartition(3)
    asked = spark.createDataFrame(list(items.items()), "item_id int, text string")
    found = [tuple(row) for row in ranked_search(documents, asked, 5, terms_at_once).collect()]
    assert len(found) == len(set(found)) and set(found) == by_all_scores(texts, items, 5)


def test_no_documents_or_no_items_give_no_rows(spark):
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = some.withColumnRenamed("doc_id", "item_id")
    assert ranked_search(some.limit(0), items).count() == 0
    assert ranked_search(some, items.limit(0)).count() == 0
