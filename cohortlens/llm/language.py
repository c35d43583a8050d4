"""Language identification that also labels the spans of mixed-language texts.

A word is scored for each language by its runs of one to three letters, hashed into a table of
fixed size.
The script of a word (a range of Unicode letters) leaves only languages that use the script.
Letters of a script that no language of the model uses belong to no known language.
Viterbi decoding then picks the best language sequence of a text, where every change of
language costs a penalty.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.model.shipping import ship_by_value

#: First and last letter of the ranges that tell scripts apart.
SCRIPTS = {
    "latin": ("A", "ɏ"),
    "greek": ("Ͱ", "Ͽ"),
    "cyrillic": ("Ѐ", "ԯ"),
    "armenian": ("԰", "֏"),
    "hebrew": ("֐", "׿"),
    "arabic": ("؀", "ݿ"),
    "devanagari": ("ऀ", "ॿ"),
    "bengali": ("\u0980", "\u09ff"),
    "gurmukhi": ("\u0a00", "\u0a7f"),
    "gujarati": ("\u0a80", "\u0aff"),
    "oriya": ("\u0b00", "\u0b7f"),
    "tamil": ("\u0b80", "\u0bff"),
    "telugu": ("\u0c00", "\u0c7f"),
    "kannada": ("\u0c80", "\u0cff"),
    "malayalam": ("\u0d00", "\u0d7f"),
    "sinhala": ("\u0d80", "\u0dff"),
    "thai": ("฀", "๿"),
    "lao": ("\u0e80", "\u0eff"),
    "tibetan": ("\u0f00", "\u0fff"),
    "myanmar": ("\u1000", "\u109f"),
    "georgian": ("\u10a0", "\u10ff"),
    "ethiopic": ("\u1200", "\u139f"),
    "khmer": ("\u1780", "\u17ff"),
    "kana": ("぀", "ヿ"),
    "han": ("㐀", "鿿"),
    "hangul": ("가", "힯"),
}

UNKNOWN = "und"

#: Feature table: letter runs of length 1, 2 and 3 have a third each.
_BUCKETS = 1 << 16
_FEATURES = 3 * _BUCKETS


@dataclass(frozen=True)
class Model:
    """``weights``: log-probability of each feature (row) by language (column). ``uses``: which
    language is written in which script (row)."""

    languages: tuple[str, ...]
    weights: np.ndarray
    uses: np.ndarray


class Reader:
    """Finds the words of a text and their features."""

    def __init__(self):
        self.letters = np.fromiter((chr(i).isalpha() for i in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)
        self.scripts = np.full(sys.maxunicode + 1, len(SCRIPTS), np.uint8)
        for i, (first, last) in enumerate(SCRIPTS.values()):
            self.scripts[ord(first) : ord(last) + 1] = i

    def read(self, text: str):
        """(start of each word, its end, the script of each letter, its three features in a row each)."""
        low = text.lower()
        if len(low) != len(text):  # some capitals have no single small letter
            low = "".join(c if len(c.lower()) > 1 else c.lower() for c in text)
        code = np.zeros(len(text) + 2, np.int64)
        code[1:-1] = np.frombuffer(low.encode("utf-32-le", "surrogatepass"), "<u4")
        is_letter = self.letters[code]
        code[~is_letter] = 1  # whatever ends a word counts alike
        at = np.flatnonzero(is_letter)
        edges = np.flatnonzero(is_letter[1:] != is_letter[:-1])
        one, before, after = code[at], code[at - 1], code[at + 1]
        two = before * 1_000_003 + one
        runs = np.stack([one * 40_503 >> 3, two * 40_503 >> 3, (two * 1_000_003 + after) * 40_503 >> 3])
        runs = runs % _BUCKETS + np.arange(3)[:, None] * _BUCKETS
        return edges[::2], edges[1::2], self.scripts[one], runs


def fit(labelled: DataFrame, max_docs: int = 10_000, lang_col: str = "lang", text_col: str = "text") -> Model:
    """Learn letter statistics from rows with a language; rows without one are skipped.

    Learns from a random sample of about ``max_docs`` rows at most, so the fit costs the same at
    any corpus size. Features are counted and added up on the executors; the driver gets one
    number for each language and feature. Without any labelled row the model knows no language.
    """
    ship_by_value(sys.modules[__name__])
    rows = labelled.where(F.col(lang_col).isNotNull()).select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    n = rows.select("lang").count()
    if n > max_docs:
        rows = rows.sample(max_docs / n, seed=0)
    size = _FEATURES + len(SCRIPTS) + 1  # features, then letters by script

    def count(batches):
        reader, seen = Reader(), {}
        for b in batches:
            for lang, text in zip(b["lang"], b["text"]):
                _, _, script, runs = reader.read(text or "")
                counts = seen.setdefault(lang, np.zeros(size, np.int64))
                np.add.at(counts, runs.ravel(), 1)
                counts[_FEATURES:] += np.bincount(script, minlength=len(SCRIPTS) + 1)
        for lang, counts in seen.items():
            at = np.flatnonzero(counts)
            yield pd.DataFrame({"lang": lang, "feature": at, "n": counts[at]})

    counted = rows.mapInPandas(count, "lang string, feature int, n long").groupBy("lang", "feature").agg(F.sum("n")).collect()
    languages = tuple(sorted({r[0] for r in counted}))
    table = np.zeros((size, len(languages)))
    for lang, feature, n in counted:
        table[feature, languages.index(lang)] = n
    runs, letters = table[:_FEATURES] + 0.1, table[_FEATURES:]
    weights = np.log(runs / runs.sum(0)).astype(np.float32)
    return Model(languages, weights, letters >= 0.01 * np.maximum(letters.sum(0), 1))


def word_scores(model: Model, starts: np.ndarray, ends: np.ndarray, script: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """How well each language explains each word; 0 for the best, less for the others.

    Languages that don't use the script of a word fall far behind, unless no language uses it.
    """
    letters = model.weights[runs[0]] + model.weights[runs[1]] + model.weights[runs[2]]
    length = ends - starts
    first = np.cumsum(length) - length
    score = np.add.reduceat(letters, first) / 3
    score *= (np.minimum(length + 2, 12) / length)[:, None]  # long words are no surer than that
    uses = model.uses[script[first]]
    score[~uses & uses.any(1)[:, None]] -= 100
    score[~uses.any(1)] = 0
    return score - score.max(1)[:, None]


def decode(scores: np.ndarray, penalty: float) -> np.ndarray:
    """The best language of every word, when each change of language costs ``penalty``."""
    n, k = scores.shape
    # No stretch gains as much elsewhere as one change costs: a single language is best.
    best = int(scores.sum(0).argmax())
    gain = np.cumsum(scores.max(1) - scores[:, best])
    if gain[-1] <= penalty or (gain - np.minimum.accumulate(np.r_[0, gain[:-1]])).max() <= penalty:
        return np.full(n, best)
    value, came = [0.0] * k, []
    for row in scores.tolist():
        top = max(value)
        least, lead = top - penalty, value.index(top)
        came.append([i if v >= least else lead for i, v in enumerate(value)])
        value = [(v if v >= least else least) + s for v, s in zip(value, row)]
    path, now = np.empty(n, np.int64), value.index(max(value))
    for i in range(n - 1, -1, -1):
        path[i] = now
        now = came[i][now]
    return path


def identify(
    docs: DataFrame, model: Model, penalty: float = 12.0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Label every whole text; returns the id, ``lang_pred``, ``score`` and ``spans``.

    ``spans``: (start, end, lang) in code points, one for each stretch of one language.
    ``lang_pred`` has the most letters of all languages of the model; ``score`` is its share of all letters. Words in
    a script that none of them uses are spans of ``und`` and count for no language, so a text of such words only has
    score 0. A null text, or one without a letter, is ``und`` with score 0 and has no spans. Rows that repeat an id are labelled one by one; an empty
    table gives no rows. Other columns are ignored.
    """
    ship_by_value(sys.modules[__name__])
    shared = docs.sparkSession.sparkContext.broadcast((model.languages, model.weights, model.uses))

    def label(text: str | None, reader: Reader, model: Model):
        starts, ends, script, runs = reader.read(text or "")
        if not len(starts) or not model.languages:
            return UNKNOWN, 0.0, []
        path = decode(word_scores(model, starts, ends, script, runs), penalty)
        length, known = ends - starts, model.uses.any(1)[script]
        if known.all():
            letters = np.bincount(path, weights=length)
        else:
            at = np.cumsum(length) - length
            letters = np.bincount(path, weights=np.add.reduceat(known, at, dtype=np.int64))
            path[~known[at]] = len(model.languages)
        best, names = int(letters.argmax()), (*model.languages, UNKNOWN)
        first = np.flatnonzero(np.r_[True, path[1:] != path[:-1]])
        last = np.r_[first[1:], len(path)] - 1
        spans = [
            {"start": int(starts[i]), "end": int(ends[j]), "lang": names[path[i]]} for i, j in zip(first, last)
        ]
        return names[best], float(letters[best] / length.sum()), spans

    def run(batches):
        reader, model = Reader(), Model(*shared.value)
        for b in batches:
            found = [label(t, reader, model) for t in b["text"]]
            lang, score, spans = zip(*found) if found else ((), (), ())
            yield pd.DataFrame({"id": b["id"], "lang_pred": lang, "score": score, "spans": spans})

    found = T.StructType.fromDDL("lang_pred string, score double, spans array<struct<start:int, end:int, lang:string>>")
    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType), *found.fields])
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInPandas(run, schema).withColumnRenamed("id", id_col)
