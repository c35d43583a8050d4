"""Secret scans over content, not over paths.

Texts are addressed by their SHA-256. A ledger records which content has been scanned with
which version of which rule; a run scans only pairs that the ledger lacks, appends what it
found, and joins the findings back to every path that holds the content, old versions included.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.storage import fresh_path
from cohortlens.model.shipping import ship_by_value
from cohortlens.sources.stores import path_exists


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has ``least`` characters or more. Raise ``version``
    with every change, so that known content is scanned again."""

    kind: str
    version: int
    pattern: str
    least: int
    group: int = 0

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        found = re.finditer(self.pattern, text, re.ASCII)
        return [(self.name, *m.span()) for m in found if len(m[self.group]) >= self.least]


RULES = (
    Rule(
        "assign", 1,
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2,
    ),
    Rule("access", 1, r"AKIA[A-Z0-9]+", 20),
    Rule("hex", 1, r"[0-9a-f]{24,}", 24),
)

_LEDGER = "blob binary, rules array<string>, found array<struct<rule:string, start:int, end:int>>"


def _scan(rules: Sequence[Rule]):
    def run(batches):
        for b in batches:
            found = [
                [s for r in rules if r.name in todo for s in r.spans(text)] for text, todo in zip(b["text"], b["rules"])
            ]
            yield pd.DataFrame({"blob": b["blob"], "rules": b["rules"], "found": found})

    return run


def scan_secrets(
    docs: DataFrame, ledger: str | None = None, rules: Sequence[Rule] = RULES, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Find secrets in every whole text; returns the id and ``found``, an array of
    (kind, start, end) in code points, by start and then in the order of ``rules``.

    ``ledger``: folder of the ledger, made if absent; without one the run keeps a ledger of
    its own under the shared checkpoint folder, so each distinct text is still scanned once.

    A null text counts as empty and has no findings. Rows that repeat an id or a text each get
    their findings; null ids stay null. An empty table gives no rows. Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_by_value(sys.modules[__name__])
    ledger = ledger or fresh_path(spark, "secret-ledger")
    text = F.coalesce(F.col(text_col), F.lit(""))
    blob = F.unhex(F.sha2(text.cast("binary"), 256)).alias("blob")
    names = F.array(*[F.lit(r.name) for r in rules])
    # The first aggregation step runs where the texts are read, so copies are not moved.
    todo = docs.select(blob, text.alias("text")).dropDuplicates(["blob"])
    if path_exists(spark, ledger):
        done = spark.read.schema(_LEDGER).parquet(ledger).groupBy("blob").agg(
            F.flatten(F.collect_set("rules")).alias("done")
        )
        missing = F.array_except(names, F.coalesce("done", F.array().cast("array<string>")))
        todo = todo.join(done, "blob", "left").select("blob", "text", missing.alias("rules")).where(F.size("rules") > 0)
    else:
        todo = todo.withColumn("rules", names)
    todo.mapInPandas(_scan(rules), _LEDGER).write.mode("append").parquet(ledger)

    kinds = F.create_map(*[F.lit(x) for r in rules for x in (r.name, r.kind)])
    found = (
        spark.read.schema(_LEDGER).parquet(ledger).where(F.size("found") > 0)
        .select("blob", F.explode("found").alias("f"))
        .where(F.col("f.rule").isin([r.name for r in rules]))
        .select("blob", F.struct("f.start", F.array_position(names, F.col("f.rule")), "f.rule", "f.end").alias("f"))
        .groupBy("blob").agg(F.array_sort(F.collect_set("f")).alias("found"))
    )
    found = found.withColumn(
        "found",
        F.transform("found", lambda f: F.struct(kinds[f["rule"]].alias("kind"), f["start"].alias("start"), f["end"].alias("end"))),
    )
    none = F.array().cast("array<struct<kind:string, start:int, end:int>>")
    return docs.select(id_col, blob).join(found, "blob", "left").select(id_col, F.coalesce("found", none).alias("found"))
