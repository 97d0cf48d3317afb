"""Toxicity scores from a weighted finite-state grammar of clauses.

A lexicon turns each word into a symbol: insult, threat, target, negation,
reported speech or other. Three small transducers then read the symbols of a
clause: reported speech and negation discount the insults and threats that
follow, a named target strengthens an insult and completes a threat. They are
composed into one machine. Its weights are summed over the matched clauses of a
text. An insult without a target counts for a part only: it takes clear evidence
to call a text toxic by one such word, and none is enough where it is quoted or negated.

Insults are learned from labelled texts: word beginnings that mark toxic texts
far more often than chance allows. So the lexicon follows the language of the
corpus. A stem that occurs once in a text is weighed apart from one that comes
back, as clean texts may quote a word. A few common English words serve as a start.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyrail.llm.tables import keep

INSULT, THREAT, TARGET, NEGATION, REPORT, OTHER, MENACE = "ihynr.t"

WORDS = {
    INSULT: "idiot idiots moron morons stupid loser losers scum worthless pathetic disgusting imbecile".split(),
    THREAT: "kill hurt destroy beat shoot stab burn crush strangle murder".split(),
    TARGET: "you your yourself he him she her they them u".split(),
    NEGATION: "not never no isn't aren't wasn't weren't don't doesn't didn't nobody neither nor without".split(),
    REPORT: "said says called calls wrote writes claimed claims quoted reported reportedly".split(),
}
SEED_EVIDENCE = 1.5
THREAT_EVIDENCE = 2.0
MAX_EVIDENCE = 4.0
STEMS = range(3, 8)
#: A stem is weighed apart by whether a text has it once, twice or more often.
LEVELS = ("", "+", "++")
TOKEN = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?|[.!?;\n]")
CLAUSE_ENDS = ".!?;\n"


@dataclass(frozen=True)
class Transducer:
    """A deterministic transducer: ``arcs[state, symbol] = (next state, output, weight)``.

    A symbol without an arc passes unchanged with weight 1; ``idle`` names the
    state it leads to (the same state where none is given).
    """

    arcs: dict
    idle: dict = field(default_factory=dict)

    def step(self, state, symbol: str):
        return self.arcs.get((state, symbol)) or (self.idle.get(state, state), symbol, 1.0)


def compose(first: Transducer, second: Transducer, symbols: str) -> Transducer:
    """One transducer that feeds the output of ``first`` to ``second``; weights multiply."""
    arcs, todo, seen = {}, [(0, 0)], {(0, 0)}
    while todo:
        state = todo.pop()
        for symbol in symbols:
            a, middle, v = first.step(state[0], symbol)
            b, out, w = second.step(state[1], middle)
            arcs[state, symbol] = ((a, b), out, v * w)
            if (a, b) not in seen:
                seen.add((a, b))
                todo.append((a, b))
    numbers = {state: i for i, state in enumerate(sorted(seen, key=lambda s: (s != (0, 0), str(s))))}
    return Transducer({(numbers[s], x): (numbers[t], o, w) for (s, x), (t, o, w) in arcs.items()})


def clause_grammar(reported: float = 0.1, negated: float = 0.1, targeted: float = 1.5, alone: float = 0.3, reach: int = 3) -> Transducer:
    """The composed grammar; the factors scale an insult's or a threat's evidence.

    ``reach``: how many words a negation covers, and how far a threat may stand
    before its target.
    """
    speech = Transducer({(0, REPORT): (1, REPORT, 1.0), (1, INSULT): (1, INSULT, reported), (1, THREAT): (1, THREAT, reported)})
    negation = Transducer(
        {(s, NEGATION): (reach, NEGATION, 1.0) for s in range(reach + 1)}
        | {(s, x): (s - 1, x, negated) for s in range(1, reach + 1) for x in (INSULT, THREAT)},
        {s: s - 1 for s in range(1, reach + 1)},
    )
    # States of the target transducer: 0 nothing yet, 1 a target was named, 2 and up: words since a threat.
    target = Transducer(
        {(0, TARGET): (1, TARGET, 1.0), (0, INSULT): (0, INSULT, alone), (1, INSULT): (1, INSULT, targeted)}
        # Who reports speech is not its target.
        | {(s, REPORT): (0, REPORT, 1.0) for s in range(1, reach + 2)}
        | {(s, THREAT): (2, THREAT, 1.0) for s in range(reach + 2)}
        | {(s, TARGET): (1, MENACE, 1.0) for s in range(2, reach + 2)},
        {s: s + 1 if s <= reach else 0 for s in range(2, reach + 2)},
    )
    symbols = INSULT + THREAT + TARGET + NEGATION + REPORT + OTHER
    return compose(compose(speech, negation, symbols), target, symbols)


class Lexicon(dict):
    """Symbol of each word, looked up once; ``marks`` has the learned stems that an insult begins with."""

    def __init__(self, stems: dict[str, float]):
        super().__init__()
        self.stems, self.marks = stems, {}
        self.fixed = {w: symbol for symbol, words in WORDS.items() for w in words}

    def __missing__(self, word: str) -> str:
        symbol = "\n" if word in CLAUSE_ENDS else self.fixed.get(word, OTHER)
        if symbol in (OTHER, INSULT):
            marks = [s for s in beginnings(word) if any(s + level in self.stems for level in LEVELS)]
            if marks or symbol == INSULT:
                symbol, self.marks[word] = INSULT, marks
        self[word] = symbol
        return symbol

    def evidence(self, words: list[str]) -> dict[str, float]:
        """Evidence of one occurrence of each of a text's insults, by how often its stem occurs in the text."""
        times = Counter(s for w in words for s in self.marks[w])
        return {
            w: max(
                [self.stems.get(leveled(s, times[s]), 0.0) / times[s] for s in self.marks[w]]
                + [SEED_EVIDENCE * (self.fixed.get(w) == INSULT)]
            )
            for w in set(words)
        }


def beginnings(word: str) -> list[str]:
    """The stems a word is known by; one shorter than the shortest stem stands for itself."""
    return [word[:k] for k in STEMS if k <= len(word)] or [f"{word}$"]


def leveled(stem: str, times: int) -> str:
    return stem + LEVELS[min(times, len(LEVELS)) - 1]


def text_score(text: str, lexicon: Lexicon, grammar: Transducer) -> float:
    """Score between 0 and 1 of one text: 1 - exp(-evidence of its matched clauses)."""
    words = TOKEN.findall(text.lower())
    symbols = "".join(map(lexicon.__getitem__, words))
    if INSULT not in symbols and THREAT not in symbols:
        return 0.0
    evidence = lexicon.evidence([w for w, symbol in zip(words, symbols) if symbol == INSULT])
    total, at = 0.0, 0
    for clause in symbols.split("\n"):
        if INSULT in clause or THREAT in clause:
            state, menace = 0, 1.0
            for k, symbol in enumerate(clause):
                state, out, weight = grammar.step(state, symbol)
                if out == INSULT:
                    total += weight * evidence[words[at + k]]
                elif out == THREAT:
                    menace = weight
                elif out == MENACE:
                    total += menace * THREAT_EVIDENCE
        at += len(clause) + 1
    return 1.0 - math.exp(-total)


def _beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = (Counter(), Counter())
        for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
            times = Counter()
            for word, n in Counter(TOKEN.findall(text.lower())).items():
                for stem in beginnings(word):
                    times[stem] += n
            counts[toxic].update(leveled(stem, n) for stem, n in times.items())
        stems = list(counts[0].keys() | counts[1].keys())
        yield pa.RecordBatch.from_pydict(
            {"stem": stems, "toxic": pa.array([counts[1][s] for s in stems], pa.int64()), "clean": pa.array([counts[0][s] for s in stems], pa.int64())}
        )


def learn_stems(docs: DataFrame, labels: DataFrame, sample_rows: int = 8_000, most_stems: int = 5_000, rounds: int = 5) -> dict[str, float]:
    """Learn word beginnings that mark toxic texts, with the evidence of each.

    ``labels`` holds the rows to learn from (``doc_id``, ``toxic`` 0 or 1);
    rows with nulls are left out. At most ``sample_rows`` of them are used,
    those with the lowest hash of ``doc_id``. Each round learns from the toxic
    texts that the stems found so far miss, and takes the clearest stems only:
    so the other words of a toxic text that was copied many times stay out.
    ``most_stems`` bounds what a round brings to the driver. Without labels of
    both kinds the result is empty, and the grammar has its built-in words.
    """
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).filter("doc_id is not null and toxic in (0, 1)").distinct()
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(sample_rows)
    texts = keep(docs.select("doc_id", "text").filter("text is not null").join(F.broadcast(sample), "doc_id").select("text", "toxic"), "labelled-texts")
    stems: dict[str, float] = {}
    for _ in range(rounds):
        # Written once, so that no task needs two Python workers and no text is scored twice.
        missed = keep(texts.filter((F.col("toxic") == 0) | (toxicity_score(stems)("text") < 0.5)), "missed-texts") if stems else texts
        found = _clearest(missed, most_stems)
        stems |= {stem: weight for stem, weight in found.items() if weight > stems.get(stem, 0.0)}
        if not found:
            break
    return stems


def _clearest(texts: DataFrame, most_stems: int) -> dict[str, float]:
    sizes = {r["toxic"]: r["n"] for r in texts.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if len(sizes) < 2:
        return {}
    share = sizes[1] / (sizes[0] + sizes[1])
    counted = texts.mapInArrow(_beginnings, "stem string, toxic long, clean long").groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    toxic, clean, seen = F.col("toxic"), F.col("clean"), F.col("toxic") + F.col("clean")
    # Likelihood ratio of the stem's own toxic share against the share in all texts.
    ratio = 2 * (toxic * F.log(toxic / seen / share) + F.when(clean > 0, clean * F.log(clean / seen / (1 - share))).otherwise(0.0))
    marked = counted.filter((toxic >= 3) & (toxic > 0.7 * seen)).withColumn("ratio", ratio).filter("ratio > 17")
    rows = marked.orderBy(F.desc("ratio"), "stem").limit(most_stems).collect()
    return _specific({r["stem"]: (r["toxic"], r["clean"]) for r in rows if r["ratio"] > 0.5 * rows[0]["ratio"]})


def _specific(counts: dict[str, tuple[int, int]]) -> dict[str, float]:
    """Evidence of each stem; a stem goes where a longer one holds nearly all its toxic texts with no more clean ones.

    So the longest stem stays, which meets the fewest words that the labelled texts don't have.
    """
    longer: dict[str, int] = {}
    for stem, (toxic, clean) in counts.items():
        word = stem.rstrip("+")
        parent = word[:-1] + stem[len(word) :]
        if parent in counts and clean <= counts[parent][1] and toxic >= 0.9 * counts[parent][0]:
            longer[parent] = toxic
    return {
        stem: min(MAX_EVIDENCE, -math.log((clean + 0.2) / (toxic + clean + 0.4)))
        for stem, (toxic, clean) in counts.items()
        if stem not in longer
    }


def toxicity_score(stems: dict[str, float], grammar: Transducer | None = None, remembered_words: int = 200_000) -> Callable[[Column], Column]:
    """A function that gives a text column's toxicity score (double, 0 to 1).

    Null and empty texts and texts without a matched clause score 0. A text is
    called toxic from 0.5 on. ``remembered_words`` bounds a task's word table;
    it is emptied beyond that and fills again.
    """
    machine = grammar or clause_grammar()

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lexicon = Lexicon(stems)
        for texts in batches:
            yield pa.array([text_score(t.as_py() or "", lexicon, machine) for t in texts], pa.float64())
            if len(lexicon) > remembered_words:
                lexicon.clear()
                lexicon.marks.clear()

    return score
