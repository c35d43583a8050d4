"""Token ids of documents, cut into pieces that fit a training sequence."""

from __future__ import annotations

import base64
import json
import os
import re
import sys
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.model.shipping import ship_by_value

#: How the byte-level vocabulary splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Runs of white space that a cut at every blank would tokenize differently.
_LONG_BLANK = re.compile(r"\s\s(?:\s|\Z)")


def added_tokens(path: str) -> dict[str, int]:
    """Texts that a tokenizer file gives an id of their own, beside its merged bytes."""
    with open(path, encoding="utf-8") as f:
        return {t["content"]: t["id"] for t in json.load(f)["added_tokens"]}


def tokenizer_path(name: str = "byte_bpe_50k.tiktoken", folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder(dict):
    """Encodes texts to little-endian 32-bit ids.

    A word and the blank before it are tokenized alike wherever they stand, so the ids of
    words seen before come from this dictionary, which starts afresh at ``limit`` words.
    ``added``: texts with an id of their own, wherever they occur.
    """

    def __init__(self, ranks: bytes, limit: int = 100_000, added: dict[str, int] | None = None):
        import tiktoken

        pairs = (line.split() for line in ranks.splitlines() if line)
        merges = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.content = sorted(merges, key=merges.get)
        self._ids = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={})
        self._limit = limit
        self._added = {text: np.array([i], "<u4").tobytes() for text, i in (added or {}).items()}
        self._cuts = re.compile("(" + "|".join(map(re.escape, self._added)) + ")") if self._added else None

    def _plain(self, text: str) -> bytes:
        return np.array(self._ids.encode_ordinary(text), "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self._limit:
            self.clear()
        ids = self[word] = self._plain(" " + word)
        return ids

    def encode(self, text: str) -> bytes:
        if self._cuts and self._cuts.search(text):
            return b"".join(self._added.get(part) or self._encode(part) for part in self._cuts.split(text))
        return self._encode(text)

    def _encode(self, text: str) -> bytes:
        if _LONG_BLANK.search(text):
            return self._plain(text)
        first, *words = text.split(" ")
        return self._plain(first) + b"".join(map(self.__getitem__, words))


def token_pieces(
    docs: DataFrame, capacity: int, end_id: int, vocabulary: str | None = None, with_ids: bool = False, added: dict[str, int] | None = None,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Tokenize every whole text, close it with ``end_id`` and cut it into pieces.

    A document of up to ``capacity`` tokens is one piece; a longer one is cut so that all
    pieces but the first are full. Returns the id, ``piece`` (from 0), ``start`` (tokens before
    it in the document), ``length``, ``ids_crc32`` and, if asked for, the ``ids`` themselves.
    ``vocabulary``: path of a rank file on the submitting machine; tasks get its content. ``added``:
    texts with an id of their own; without it, those of the file ``byte_bpe_50k.json`` beside the default one.

    A null or empty text is the end token alone. Rows that repeat an id are cut one by one.
    """
    ship_by_value(sys.modules[__name__])
    with open(vocabulary or tokenizer_path(), "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())
    if added is None and vocabulary is None:
        added = added_tokens(tokenizer_path("byte_bpe_50k.json"))
    end = np.array([end_id], "<u4").tobytes()

    def run(batches):
        encoder = Encoder(ranks.value, added=added)
        for b in batches:
            rows = []
            for key, text in zip(b["id"], b["text"]):
                ids = encoder.encode(text) + end
                n = len(ids) // 4
                edges = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
                for k, (i, j) in enumerate(zip(edges, edges[1:])):
                    part = ids[4 * i : 4 * j]
                    rows.append((key, k, i, j - i, zlib.crc32(part), *([np.frombuffer(part, "<i4")] * with_ids)))
            yield pd.DataFrame(rows, columns=names)

    fields = [T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("piece", T.IntegerType())]
    fields += [T.StructField(c, T.LongType()) for c in ("start", "length", "ids_crc32")]
    fields += [T.StructField("ids", T.ArrayType(T.IntegerType()))] * with_ids
    names = [f.name for f in fields]
    return docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).mapInPandas(
        run, T.StructType(fields)
    )
