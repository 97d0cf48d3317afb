"""Spelling variants: words one edit apart, found by walking a trie of all words, and the form each one stands for.

The trie is a table of edges; a node is named by the letters that lead to it. A
state of the walk is a word, how many of its letters are used, and the node
reached. Each word walks along itself for the first half of its letters. From
there on it may at any point take another letter than its own, or one more. After
that edit it must go on by its own letters, and where it ends on a whole word,
the two are near. The same walk over the reversed words finds the edits in the
first half. So no state ever branches near the root, where nearly every letter
leads on.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyrail.llm.tables import keep

#: Runs of letters of the western European alphabets.
RUNS = r"[A-Za-zÀ-ÿ]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def text_words(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``word`` for every run of letters in every text, A-Z as small letters. Null texts have none."""
    lowered = F.translate("text", CAPITALS, CAPITALS.lower())
    return docs.select("doc_id", F.explode(F.regexp_extract_all(lowered, F.lit(RUNS), F.lit(0))).alias("word"))


def _walk(words: DataFrame, shortest: int, longest: int) -> DataFrame:
    """Pairs ``word``, ``near`` where ``near`` has one letter replaced or added in the second half of ``word``."""
    # Each step is written once, so that no plan holds a whole walk; such plans fill the memory of Spark's driver.
    depths = F.explode(F.sequence(F.lit(shortest // 2), F.length("word"))).alias("used")
    steps = keep(words.select("word", depths).withColumn("node", F.expr("left(word, used)")), "word-steps")
    # An edge is known by its letter and the two that follow; fewer follow only where a word ends.
    edges = steps.select("node", F.expr("substr(word, used + 1, 1)").alias("letter"), F.expr("substr(word, used + 2, 2)").alias("then"))
    edges = keep(edges.filter("letter <> ''").distinct(), "word-edges")
    # The letter taken comes before the word's own next one (skipped 0) or replaces it (skipped 1).
    skipped = F.explode(F.expr("if(used < length(word), array(0, 1), array(0))")).alias("skipped")
    states = steps.filter("used >= length(word) div 2").select("word", "node", "used", skipped)
    states = states.withColumn("then", F.expr("substr(word, used + skipped + 1, 2)")).join(edges, ["node", "then"])
    states = states.filter("skipped = 0 or letter <> substr(word, used + 1, 1)")
    states = states.select("word", F.concat("node", "letter", "then").alias("node"), F.expr("used + skipped + 2").alias("used"))
    nodes, reach = steps.select("node"), 8
    # Each level of the walk follows more edges than the one before; the last one must end on a word.
    while reach < longest - longest // 2:
        states = states.select("word", F.expr(f"concat(node, substr(word, used + 1, {reach}))").alias("node"), (F.col("used") + reach).alias("used"))
        states, reach = keep(states.join(nodes, "node", "left_semi"), "word-states"), 4 * reach
    ended = states.select("word", F.expr("concat(node, substr(word, used + 1))").alias("near"))
    return ended.join(words.select(F.col("word").alias("near")), "near", "left_semi").select("word", "near")


def near_words(words: DataFrame) -> DataFrame:
    """All pairs ``word``, ``near`` of different words that one added, missing or replaced letter sets apart, in both orders."""
    sizes = words.agg(F.min(F.length("word")), F.max(F.length("word"))).first()
    if sizes[0] is None:
        return words.select("word", F.col("word").alias("near"))
    forward = _walk(words.select("word"), *sizes)
    backward = _walk(words.select(F.reverse("word").alias("word")), *sizes).select(F.reverse("word").alias("word"), F.reverse("near").alias("near"))
    found = keep(forward.unionByName(backward).distinct(), "near-words")
    # Replaced letters are found from both words, added ones from the shorter.
    added = found.filter(F.length("near") > F.length("word"))
    return found.unionByName(added.select(F.col("near").alias("word"), F.col("word").alias("near")))


def spelling_variants(words: DataFrame, least_length: int = 6, least_count: int = 5, times: int = 5) -> DataFrame:
    """The common spelling that each word is a variant of.

    ``words`` has one row per occurrence, with column ``word``; null ones don't
    count. Words of at least ``least_length`` letters and ``least_count``
    occurrences take part. Returns ``word``, ``n`` (occurrences), ``n_near``
    (words one edit apart), ``form`` (the most frequent of these, the first in
    code-point order among equals, if it occurs at least ``times`` times as
    often; else null), ``form_n`` and ``root`` (where following the forms ends;
    the word itself if it has none). Without words the result is empty.
    """
    counted = words.filter(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
    counted = keep(counted.filter(F.col("n") >= least_count), "word-counts")
    named = counted.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best")
    neighbours = near_words(counted).join(named, "near").groupBy("word").agg(F.count("*").alias("n_near"), best)
    judged = counted.join(neighbours, "word", "left").withColumn("follows", -F.col("best.less") >= times * F.col("n"))
    forms = judged.select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(F.col("follows"), F.col("best.form")).alias("form"),
        F.when(F.col("follows"), -F.col("best.less")).alias("form_n"),
    )
    forms = keep(forms.withColumn("root", F.coalesce("form", "word")), "word-forms")
    # Counts grow by the factor with each form, which bounds the way to the root; each round doubles what is covered.
    steps = math.log(max(times, forms.agg(F.max("n")).first()[0] or 1), times) + 1
    for _ in range(math.ceil(math.log2(steps))):
        further = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        forms = keep(forms.join(further, "root").drop("root").withColumnRenamed("next", "root"), "word-forms")
    return forms.select("word", "form", "root", "n", "n_near", "form_n")
