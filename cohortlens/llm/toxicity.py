"""Toxicity scores from a grammar of clauses.

A word alone says little: "idiot" weighs more when someone is addressed, and less when the clause
denies it or reports what another person said. So each clause is read by weighted finite-state
transducers, one for each of these patterns, composed into a single machine. It turns the classes
of the words into points, and a logistic model turns the points of all clauses into a score.

The words that insult are learned from labelled texts, as whole words and as word beginnings, which
also covers inflected forms. Pronouns, negations, verbs of saying and threats are given.
"""

from __future__ import annotations

import re
import sys
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.model.shipping import ship_by_value

WORD, INSULT, THREAT, TARGET, NOT, SAYS = "word", "insult", "threat", "target", "not", "says"
CLASSES = (WORD, INSULT, THREAT, TARGET, NOT, SAYS)

#: Words of each class in English, German, French and Spanish.
GIVEN = {
    TARGET: "you your yourself he she they him them du dich dir ihr er sie ihn tu te toi vous il elle ils elles tú ti usted él ella ellos",
    NOT: "not no never nor neither nicht kein keine keiner nie niemals ne pas jamais ni nunca jamás tampoco",
    SAYS: "said says say wrote writes called calls claimed quoted sagte sagt schrieb nannte dit disait écrit appelait dijo dice escribió llamó",
    THREAT: "kill hurt beat shoot stab destroy töten umbringen schlagen erschießen tuer frapper abattre matar golpear disparar",
}

#: {(state, class read): (next state, class written, weight)}. Without an arc a class is copied with weight 1.
Arcs = dict[tuple[int, str], tuple[int, str, float]]

_SCOPE = 3  # words that a negation reaches

NEGATION: Arcs = {
    **{(s, c): (s - 1, c, 1.0) for s in range(1, _SCOPE + 1) for c in (WORD, TARGET, SAYS)},
    **{(s, INSULT): (s - 1, INSULT, 0.25) for s in range(1, _SCOPE + 1)},
    **{(s, THREAT): (s - 1, WORD, 1.0) for s in range(1, _SCOPE + 1)},
    **{(s, NOT): (_SCOPE, WORD, 1.0) for s in range(_SCOPE + 1)},
}
REPORTED_SPEECH: Arcs = {(0, SAYS): (1, WORD, 1.0), (1, INSULT): (1, INSULT, 0.5), (1, THREAT): (1, WORD, 1.0)}
#: An insult counts more after its target; a target that follows an insult adds points of its own.
AIMED_INSULT: Arcs = {
    (0, TARGET): (1, TARGET, 1.0), (1, INSULT): (1, INSULT, 1.5), (0, INSULT): (2, INSULT, 1.0), (2, TARGET): (1, INSULT, 0.5),
}
#: A threat needs a target after it.
AIMED_THREAT: Arcs = {(0, THREAT): (1, THREAT, 0.0), (0, TARGET): (0, TARGET, 0.0), (1, TARGET): (0, TARGET, 4.0), (1, THREAT): (1, THREAT, 0.0)}


def compose(first: Arcs, second: Arcs) -> Arcs:
    """The machine that reads what ``first`` reads and writes what ``second`` makes of its output."""
    states, arcs = {(0, 0): 0}, {}
    for a, b in (todo := [(0, 0)]):
        for read in CLASSES:
            next_a, between, weight_a = first.get((a, read), (a, read, 1.0))
            next_b, written, weight_b = second.get((b, between), (b, between, 1.0))
            if (next_a, next_b) not in states:
                states[next_a, next_b] = len(states)
                todo.append((next_a, next_b))
            arcs[states[a, b], read] = states[next_a, next_b], written, weight_a * weight_b
    return arcs


GRAMMAR = compose(compose(compose(NEGATION, REPORTED_SPEECH), AIMED_INSULT), AIMED_THREAT)

_WORD = re.compile(r"[^\W\d_]+")
_CLAUSE = re.compile(r"[^.,;:!?\n]+")


def beginnings(word: str) -> list[str]:
    """What can mark ``word`` as an insult: its beginnings of three letters or more, and the whole word."""
    return [word[:n] for n in range(3, min(len(word), 12))] + [word + "."]


class Lexicon(dict):
    """Class and strength of each word; starts afresh at ``limit`` words."""

    def __init__(self, insults: dict[str, float], limit: int = 400_000):
        self._insults, self._limit = insults, limit
        self._given = {w: (kind, float(kind == TARGET)) for kind, words in GIVEN.items() for w in words.split()}

    def __missing__(self, word: str) -> tuple[str, float]:
        if len(self) >= self._limit:
            self.clear()
        low = word.lower()
        strength = max((self._insults.get(b, 0.0) for b in beginnings(low)), default=0.0)
        found = self[word] = (INSULT, strength) if strength else self._given.get(low, (WORD, 0.0))
        return found


def clause_points(words: list[tuple[str, float]]) -> float:
    """Points of one clause, given the class and strength of its words."""
    state, points = 0, 0.0
    for kind, strength in words:
        state, _, weight = GRAMMAR[state, kind]
        points += weight * strength
    return points


def read(text: str, lexicon: Lexicon) -> tuple[list[tuple[int, int, float]], int]:
    """(start, end, points) of each clause of ``text`` with any points, and the number of words."""
    words = _WORD.findall(text)
    if not any(lexicon[w][0] in (INSULT, THREAT) for w in words):
        return [], len(words)
    found = ((*m.span(), clause_points([lexicon[w] for w in _WORD.findall(m[0])])) for m in _CLAUSE.finditer(text))
    return [f for f in found if f[2] > 0], len(words)


def traits(clauses: list[tuple[int, int, float]], n_words: int) -> tuple[float, float, float]:
    """What the score depends on: all points, points by length, and those of the worst clause."""
    points = [p for _, _, p in clauses]
    total = sum(points)
    return tuple(np.log1p([total, 100 * total / max(n_words, 1), max(points, default=0.0)]).tolist())


@dataclass(frozen=True)
class Model:
    """``insults``: strength of word beginnings and whole words. ``weights``: of the traits, then the constant."""

    insults: dict[str, float]
    weights: np.ndarray

    def score(self, values: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(values @ self.weights[:-1] + self.weights[-1], -30, 30)))


def _surprise(a: Column, all_a: int, b: Column, all_b: int) -> Column:
    """Log-likelihood ratio of ``a`` in ``all_a`` texts and ``b`` in ``all_b`` against an equal share in both."""

    def part(n: Column, total: int, both: Column) -> Column:
        return F.when(n > 0, n * F.log(n * (all_a + all_b) / (both * total))).otherwise(0.0)

    without = all_a + all_b - a - b
    return 2 * (part(a, all_a, a + b) + part(b, all_b, a + b) + part(all_a - a, all_a, without) + part(all_b - b, all_b, without))


def learn_insults(labelled: DataFrame, n_toxic: int, n_other: int) -> dict[str, float]:
    """Word beginnings that clearly more toxic texts have than others, with the log of how many times more."""

    def count(batches):
        seen: dict[str, list[int]] = {}
        for b in batches:
            for text, toxic in zip(b["text"], b["toxic"]):
                for mark in {x for w in set(_WORD.findall(text.lower())) for x in beginnings(w)}:
                    seen.setdefault(mark, [0, 0])[toxic] += 1
                if len(seen) > 500_000:
                    yield pd.DataFrame([(k, *v) for k, v in seen.items()], columns=["mark", "other", "toxic"])
                    seen = {}
        yield pd.DataFrame([(k, *v) for k, v in seen.items()], columns=["mark", "other", "toxic"])

    counts = labelled.mapInPandas(count, "mark string, other long, toxic long").groupBy("mark").agg(
        F.sum("other").alias("other"), F.sum("toxic").alias("toxic")
    )
    times = F.log((F.col("toxic") + 0.5) / (n_toxic + 1)) - F.log((F.col("other") + 0.5) / (n_other + 1))
    clear = counts.where((F.col("toxic") >= 3) & (times > 1.5) & (_surprise(F.col("toxic"), n_toxic, F.col("other"), n_other) > 20))
    return dict(clear.select("mark", times).collect())


def fit_weights(values: np.ndarray, toxic: np.ndarray, times: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Logistic regression by Newton steps; ``times``: how often each row counts."""
    x = np.c_[values, np.ones(len(values))]
    weights, shrink = np.zeros(x.shape[1]), np.diag([0.1] * values.shape[1] + [1e-3])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (times * p * (1 - p))[:, None]).T @ x + shrink, x.T @ (times * (toxic - p)) - shrink @ weights)
        weights = weights + np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return weights


def fit(labelled: DataFrame, max_docs: int = 10_000, label_col: str = "toxic", text_col: str = "text") -> Model:
    """Learn from rows with a label of 0 or 1, at most about ``max_docs`` of each, chosen at random.

    The driver gets the insults found and three numbers for each of these rows. Without rows of
    both labels nothing can be told apart: no word insults, and every text gets the share of toxic ones.
    """
    ship_by_value(sys.modules[__name__])
    rows = labelled.where(F.col(label_col).isin(0, 1)).select(
        F.col(label_col).cast("int").alias("toxic"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    )
    total = {0: 0, 1: 0} | dict(rows.groupBy("toxic").count().collect())
    share = {k: min(1.0, max_docs / max(n, 1)) for k, n in total.items()}
    rows = rows.sampleBy("toxic", share, seed=0)
    insults = learn_insults(rows, *(max(1, round(total[k] * share[k])) for k in (1, 0))) if total[0] and total[1] else {}

    def measure(batches):
        lexicon = Lexicon(insults)
        for b in batches:
            yield pd.DataFrame({"toxic": b["toxic"], "traits": [traits(*read(t, lexicon)) for t in b["text"]]})

    found = rows.mapInPandas(measure, "toxic int, traits array<double>").collect()
    if not found:
        return Model({}, np.array([0.0, 0.0, 0.0, -30.0]))
    toxic = np.array([r.toxic for r in found])
    return Model(insults, fit_weights(np.array([r.traits for r in found]), toxic, np.where(toxic, 1 / share[1], 1 / share[0])))


def score_toxicity(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text; returns the id, ``score`` (0 to 1) and ``clauses``.

    ``clauses``: (start, end, points) in code points, one for each clause with points.

    A null text counts as empty. It has no clauses and gets the score of a text without insults.
    Rows that repeat an id are scored one by one; an empty table gives no rows. Other columns are ignored.
    """
    ship_by_value(sys.modules[__name__])
    shared = docs.sparkSession.sparkContext.broadcast((model.insults, model.weights))

    def run(batches):
        model = Model(*shared.value)
        lexicon = Lexicon(model.insults)
        for b in batches:
            if b.empty:
                continue
            found = [read(t or "", lexicon) for t in b["text"]]
            clauses = [[{"start": s, "end": e, "points": p} for s, e, p in c] for c, _ in found]
            yield pd.DataFrame({"id": b["id"], "score": model.score(np.array([traits(*f) for f in found])), "clauses": clauses})

    schema = T.StructType.fromDDL("score double, clauses array<struct<start:int, end:int, points:double>>")
    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType), *schema.fields])
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInPandas(run, schema).withColumnRenamed("id", id_col)
