"""How two tokenizers cut the same texts, and which of their tokens overlap.

Both token sequences of a text cover the same bytes. Walking along them with one pointer each
gives every pair of overlapping tokens (a link), and a cut wherever both end a token at the same
byte. The walk is done in lockstep: a NumPy vector holds the pointers of all documents of a
block, every step moves all of them, and finished documents leave the vector. Long documents
enter it at several places, so the number of steps is bounded.

How often two tokens are linked is counted over the whole corpus. These counts grow with the
corpus, so only the most frequent pairs, in a table of fixed size, are sent to all tasks; links of
rarer pairs meet their counts in a join.
"""

from __future__ import annotations

import hashlib
import sys
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.llm import tokens
from cohortlens.llm.storage import stored
from cohortlens.model.shipping import ship_by_value

#: Tokens between two places where a long document is entered.
LANE = 512

#: Characters of text aligned at once, unless one text has more.
BLOCK = 500_000

#: Words of which each encoder remembers the tokens.
_WORDS = 150_000

#: Pairs counted before a task hands the counts on.
_HELD = 1_000_000

_FIELDS = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links binary"


class PieceEncoder(dict):
    """Encodes texts with a sentence-piece vocabulary, to little-endian 32-bit ids.

    No piece of the vocabulary goes on after a blank, so a word between single blanks always has
    the same pieces, and those of known words come from this dictionary. The value None stands for
    a word whose pieces don't spell it, as when it holds the character that marks blanks.
    """

    def __init__(self, model: bytes, limit: int = 400_000):
        from sentencepiece import SentencePieceProcessor

        self._pieces = SentencePieceProcessor(model_proto=model)
        self._limit = limit
        names = [self._pieces.id_to_piece(i) for i in range(self._pieces.vocab_size())]
        if any("▁" in n.lstrip("▁") for n in names):
            raise ValueError("the vocabulary has pieces that span words")
        self.content = [
            bytes([int(n[3:5], 16)]) if self._pieces.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)
        ]

    def _plain(self, text: str) -> bytes | None:
        ids = self._pieces.encode(text)
        same = b"".join(map(self.content.__getitem__, ids)) == b" " + text.encode()
        return np.array(ids, "<u4").tobytes() if same else None

    def __missing__(self, word: str) -> bytes | None:
        if len(self) >= self._limit:
            self.clear()
        ids = self[word] = self._plain(word)
        return ids

    def encode(self, text: str) -> bytes | None:
        """Ids whose pieces spell a blank and ``text``, or None if they spell something else."""
        if text[:1] == " " or text[-1:] == " " or "  " in text:
            return self._plain(text)
        ids = list(map(self.__getitem__, text.split(" ")))
        return None if None in ids else b"".join(ids)


def entries(end_a: np.ndarray, end_b: np.ndarray, starts: np.ndarray, lane: int = LANE) -> np.ndarray:
    """Token numbers of A where a walk can begin: ``starts``, and a common cut after about every ``lane`` tokens."""
    at = np.arange(lane, len(end_a), lane)
    while True:
        found = end_b[np.searchsorted(end_b, end_a[at - 1])] == end_a[at - 1]
        if found.all():
            return np.union1d(starts, at)
        at = at + ~found
        at = np.unique(at[at < len(end_a)])


def walk(end_a: np.ndarray, end_b: np.ndarray, a: np.ndarray) -> tuple[np.ndarray, ...]:
    """(A and B token of every link, A and B token that end each group), given the ends of all tokens.

    ``a``: tokens of A at which the walks start, each going on to the next one's start.
    """
    stop = np.r_[a[1:], len(end_a)]
    b = np.where(a > 0, np.searchsorted(end_b, end_a[a - 1]) + 1, 0)
    links, cuts = [], []
    while len(a):
        links.append((a, b))
        left, right = end_a[a], end_b[b]
        cut = left == right
        cuts.append((a[cut], b[cut]))
        a, b = a + (left <= right), b + (right <= left)
        going = a < stop
        if not going.all():
            a, b, stop = a[going], b[going], stop[going]
    return *(np.concatenate(x) for x in zip(*links)), *(np.concatenate(x) for x in zip(*cuts))


def _spelled(ids_a, ids_b, cut_a, cut_b, size_a: int, size_b: int) -> np.ndarray:
    """All groups in order: for every token its place in the table of ids and what follows them."""
    last_a, last_b = np.zeros(len(ids_a), np.int64), np.zeros(len(ids_b), np.int64)
    last_a[cut_a] = last_b[cut_b] = 1
    ends_a, ends_b = np.sort(cut_a) + 1, np.sort(cut_b) + 1
    place_a = np.arange(len(ids_a)) + np.r_[0, ends_b][np.cumsum(last_a) - last_a]
    place_b = np.arange(len(ids_b)) + ends_a[np.cumsum(last_b) - last_b]
    spelled = np.empty(len(ids_a) + len(ids_b), np.int64)
    spelled[place_a] = ids_a + last_a * size_a
    spelled[place_b] = ids_b + last_b * size_b + 2 * size_a
    return spelled


def _align_block(texts: list[tuple[int, bytes, bytes]], length_a: np.ndarray, length_b: np.ndarray, names: list[str]) -> list[tuple]:
    """Result rows of documents given as (key, ids of A, ids of B), none of them without tokens."""
    size_a, size_b = len(length_a), len(length_b)
    ids_a = np.frombuffer(b"".join(t[1] for t in texts), "<u4").astype(np.int64)
    ids_b = np.frombuffer(b"".join(t[2] for t in texts), "<u4").astype(np.int64)
    n_a, n_b = (np.array([len(t[k]) // 4 for t in texts]) for k in (1, 2))
    first_a = np.cumsum(n_a) - n_a
    end_a, end_b = np.cumsum(length_a[ids_a]), np.cumsum(length_b[ids_b])
    a, b, cut_a, cut_b = walk(end_a, end_b, entries(end_a, end_b, first_a))

    doc = np.repeat(np.arange(len(texts)), n_a)
    n_links, n_groups = np.bincount(doc[a]), np.bincount(doc[cut_a])
    keys = np.sort(doc[a] * (size_a * size_b) + ids_a[a] * size_b + ids_b[b]) % (size_a * size_b)
    links = np.split(keys, np.cumsum(n_links)[:-1])
    spelled = iter(_spelled(ids_a, ids_b, cut_a, cut_b, size_a, size_b).tolist())
    rows = []
    for (key, *_), na, nb, ng, linked in zip(texts, n_a.tolist(), n_b.tolist(), n_groups.tolist(), links):
        groups = "".join(map(names.__getitem__, islice(spelled, na + nb)))[:-1]
        rows.append((*key, na, nb, ng, len(linked), hashlib.sha256(groups.encode()).hexdigest(), _packed(linked)))
    return rows


def _packed(keys: np.ndarray) -> bytes:
    """Sorted numbers under 2^40 as differences: all lowest bytes, then all second ones, and so on."""
    return np.diff(keys, prepend=0).astype("<i8").view(np.uint8).reshape(-1, 8).T[:5].tobytes()


def unpacked(packed: bytes) -> np.ndarray:
    """The numbers that ``_packed`` wrote."""
    parts = np.frombuffer(packed, np.uint8).reshape(5, -1)
    wide = np.zeros((parts.shape[1], 8), np.uint8)
    wide[:, :5] = parts.T
    return np.cumsum(wide.view("<i8").ravel())


def align(docs: DataFrame, ranks: bytes, pieces: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenize and align every whole text; the stored result has one row for each input row.

    Returns the id, ``row`` (a number of its own for each row), ``n_a``, ``n_b``, ``n_groups``,
    ``n_links``, ``groups_sha256`` and ``links``: for ``unpacked``, the sorted pairs
    (id of A) * (size of vocabulary B) + (id of B) of all links. ``ranks`` and ``pieces`` are the
    contents of the two vocabulary files: a byte-level one (A) and a sentence-piece one (B).

    A blank is put before each text. Null and empty texts, and those that the pieces of B don't
    spell exactly, have no tokens: counts of 0, an empty ``groups_sha256`` and no links.
    """
    for m in (sys.modules[__name__], tokens):
        ship_by_value(m)
    files = docs.sparkSession.sparkContext.broadcast((ranks, pieces))

    def run(batches):
        encoder_a, encoder_b = tokens.Encoder(files.value[0], _WORDS), PieceEncoder(files.value[1], _WORDS)
        lengths = [np.array(list(map(len, e.content))) for e in (encoder_a, encoder_b)]
        names = [f"{i}{end}" for length, ends in zip(lengths, (",|", ",;")) for end in ends for i in range(len(length))]

        def results(block, rest):
            return pd.DataFrame(rest + (_align_block(block, *lengths, names) if block else []), columns=fields.names)

        for b in batches:
            block, rest, held = [], [], 0
            for *key, text in zip(b["id"], b["row"], b["text"]):
                ids = encoder_b.encode(text) if text else None
                if ids is None:
                    rest.append((*key, 0, 0, 0, 0, "", b""))
                    continue
                block.append((key, encoder_a.encode(" " + text), ids))
                held += len(text)
                if held > BLOCK:
                    yield results(block, rest)
                    block, rest, held = [], [], 0
            yield results(block, rest)

    fields = T.StructType([
        T.StructField("id", docs.schema[id_col].dataType), T.StructField("row", T.LongType()), *T.StructType.fromDDL(_FIELDS).fields
    ])
    texts = docs.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"), F.col(text_col).alias("text"))
    return stored(texts.mapInPandas(run, fields), "aligned-texts", compression="zstd").withColumnRenamed("id", id_col)


def pair_counts(aligned: DataFrame, size_b: int) -> DataFrame:
    """(``pair``, ``n``, ``best``) for every pair of tokens that is linked anywhere.

    ``n``: links of the pair in the whole corpus; ``best``: no other pair of its B token has more.
    """

    def count(batches):
        held, n = [], 0

        def summed():
            keys, at = np.unique(np.concatenate([k for k, _ in held]), return_inverse=True)
            return keys, np.bincount(at, np.concatenate([c for _, c in held])).astype(np.int64)

        for b in batches:
            for links in b["links"]:
                if links:
                    held.append(np.unique(unpacked(links), return_counts=True))
                    n += len(held[-1][0])
                if n > _HELD:
                    held = [summed()]
                    n = len(held[0][0])
                    if n > _HELD // 2:
                        yield pd.DataFrame(dict(zip(("pair", "n"), held[0])))
                        held, n = [], 0
        if held:
            yield pd.DataFrame(dict(zip(("pair", "n"), summed())))

    counts = stored(aligned.select("links").mapInPandas(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")), "pair-counts")
    token = F.pmod("pair", F.lit(size_b)).alias("token")
    most = counts.groupBy(token).agg(F.max("n").alias("most"))  # one row for each token of B
    best = counts.withColumn("token", token).join(F.broadcast(most), "token")
    return best.select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


#: Size class of a count, so that the classes of all counts are few.
_CLASS = "floor(log2(n) * 8)"


def _least_class(counts: DataFrame, size: int) -> float:
    """The least size class that can be sent to all tasks, if they take ``size`` pairs in total."""
    least, total = float("inf"), 0
    for number, n in sorted(counts.groupBy(F.expr(_CLASS)).count().collect(), reverse=True):
        total += n
        if total > size:
            break
        least = number
    return least


def token_overlap(
    docs: DataFrame, ranks: bytes, pieces: bytes, frequent: int = 1 << 20, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Align every text, and say how usual its links are in the corpus.

    Adds to the columns of ``align`` (without ``links``) ``n_best``, the links whose pair is the most
    frequent one of its B token, and ``count_sum``, the sum of the corpus-wide counts over all links.
    ``frequent``: how many pairs are sent to every task at most (17 bytes each); the others are joined.

    Null, empty and inexactly spelled texts have zeros. Rows that repeat an id, or are equal in
    everything, count one by one; null ids stay. An empty table gives no rows. Other columns are ignored.
    """
    aligned = align(docs, ranks, pieces, id_col, text_col)
    counts = stored(pair_counts(aligned, len(PieceEncoder(pieces).content)), "best-pairs")
    is_frequent = F.expr(_CLASS) >= _least_class(counts, frequent)
    head = counts.where(is_frequent).toPandas().sort_values("pair")
    table = docs.sparkSession.sparkContext.broadcast(tuple(head[c].to_numpy() for c in ("pair", "n", "best")))

    def look_up(batches):
        known, count, best = table.value
        for b in batches:
            rows = []
            for row, links in zip(b["row"], b["links"]):
                keys, n = np.unique(unpacked(links), return_counts=True)
                at = np.minimum(np.searchsorted(known, keys), max(len(known) - 1, 0))
                hit = known[at] == keys if len(known) else np.zeros(len(keys), bool)
                at, times = at[hit], n[hit]
                rare = [{"pair": int(k), "times": int(t)} for k, t in zip(keys[~hit], n[~hit])]
                rows.append((row, int(times[best[at]].sum()), sum((times * count[at]).tolist()), rare))
            yield pd.DataFrame(rows, columns=["row", "n_best", "count_sum", "rare"])

    found = stored(
        aligned.where("n_links > 0").select("row", "links").mapInPandas(
            look_up, "row long, n_best long, count_sum long, rare array<struct<pair:long, times:long>>"
        ), "frequent-links",
    )
    rare = found.select("row", F.inline("rare")).join(counts.where(~is_frequent), "pair").select(
        "row", F.when(F.col("best"), F.col("times")).otherwise(0).alias("n_best"), (F.col("times") * F.col("n")).alias("count_sum")
    )
    sums = found.drop("rare").unionByName(rare).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return aligned.drop("links").join(sums, "row", "left").fillna(0, ["n_best", "count_sum"]).drop("row")
