"""Spelling variants against a comparison of all pairs. The words are made up."""

import random
from collections import Counter

from keyrail.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


def variants(words, least_length=6, least_count=5, times=5):
    n = {w: c for w, c in Counter(words).items() if w and len(w) >= least_length and c >= least_count}
    near = {w: [x for x in n if one_edit(w, x)] for w in n}
    best = {w: min(near[w], key=lambda x: (-n[x], x)) for w in n if near[w]}
    form = {w: x for w, x in best.items() if n[x] >= times * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}


def grouped(spark, words):
    rows = spark.createDataFrame([(w,) for w in words], "word string")
    return [tuple(r) for r in spelling.spelling_variants(rows).collect()]


def test_variants_match_a_comparison_of_all_pairs(spark):
    dealt = random.Random(3)
    stems = ["".join(dealt.choices("abé", k=dealt.randint(6, 9))) for _ in range(60)] + ["x" * n for n in range(6, 40)] + ["zzzzzzzb" * 9]
    words = [None, "", "short"] * 9
    for stem in stems:
        words += [stem] * dealt.choice([4, 5, 26, 130, 700])
        at = dealt.randrange(len(stem))
        for changed in (stem[:at] + stem[at + 1 :], stem[:at] + "b" + stem[at:], stem[:at] + "ü" + stem[at + 1 :]):
            words += [changed] * dealt.choice([4, 5, 25])
    found = grouped(spark, words)
    assert len(found) == len(set(found)) and set(found) == variants(words)


def test_no_words_give_no_variants(spark, docs):
    assert grouped(spark, [None]) == []
    words = [r.word for r in spelling.text_words(docs).collect()]
    assert Counter(words)["quick"] == 3 and "zürich" in words and "Été" in words


def test_near_words_come_from_a_finished_walk(spark, capsys):
    # A plan that holds both walks whole, and each of them twice, fills the memory of Spark's driver.
    words = spark.createDataFrame([("bramble",), ("brambles",), ("x" * 60,)], "word string")
    found = spelling.near_words(words)
    found.explain()
    assert capsys.readouterr().out.count("Exchange") <= 2
    assert sorted(map(tuple, found.collect())) == [("bramble", "brambles"), ("brambles", "bramble")]
