"""Ranked search against scores computed one by one. All texts are made up."""

import math
import random
import re
from collections import Counter

from keyrail.llm import ranked_search

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def terms(text):
    return re.findall(TERM, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranking(docs, items, most):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    sizes = [sum(c.values()) for _, c in counts]
    count, total = sum(n > 0 for n in sizes), sum(sizes)
    held = Counter(t for _, c in counts for t in c)
    rows = set()
    for item, text in items:
        scores = []
        for (doc, c), n in zip(counts, sizes):
            m = 75 + 25 * n * count // total if total else 0
            score = sum(math.floor(1000 * math.log((2 * count + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text) if t in c)
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        rows |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:most], 1)}
    return rows


def test_ranking_matches_single_scores(spark, monkeypatch):
    # Small limits, so that several blocks, slices and score tables are used.
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", 150)
    monkeypatch.setattr(ranked_search, "CELLS", 2_000)
    dealt = random.Random(1)
    words = ["the", "of", "Été", "été", "東京", "a1", "x", *(f"w{i}" for i in range(60))]

    def text(most):
        return "".join(w + dealt.choice([" ", "-", "\n", "_", "\x1c"]) for w in dealt.choices(words, [40 / (i + 1) for i in range(len(words))], k=dealt.randrange(most)))

    docs = [(i, text(60)) for i in range(300)] + [(None, "the w1"), (300, None), (301, ""), (302, "-- !"), (303, "W1 w1"), (304, "w1 W1")]
    docs += [(i + 400, t) for i, t in docs[:40]]
    items = [(i, text(30)) for i in range(25)] + [(30, ""), (31, None), (32, "unheard"), (33, "w1 w1 w2")]
    asked = spark.createDataFrame([*items, items[3]], "item_id long, text string")
    found = ranked_search.search(spark.createDataFrame(docs, "doc_id long, text string").repartition(3), asked, 7)
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == ranking(docs, items, 7)


def test_shared_terms_are_added_once():
    plan = ranked_search.sharing_plan({1: {"a": 1, "b": 1, "c": 1}, 2: {"a": 1, "b": 1, "c": 1}, 3: {"a": 1, "b": 1, "d": 2}})
    assert sum(x.shape[1] for x in plan.levels) == 3 and plan.roots[0] == plan.roots[1]


def test_empty_tables(spark, docs, no_docs):
    items = spark.createDataFrame([(1, "fox")], "item_id long, text string")
    assert ranked_search.search(no_docs, items).count() == 0
    assert ranked_search.search(docs, items.limit(0)).count() == 0
