"""Prepares a text corpus for training: from raw documents to packed token sequences.

Each stage gets the documents that the one before it kept, written as Parquet in between, so a
lost executor costs one stage at most. All stages but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import decontamination, language, lines, packing, simhash, tokens
from cohortlens.llm.storage import small_batches, stored
from cohortlens.sources.tables import read_table


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_row``, a hash of all columns. Ids can be null or repeat; only equal rows share this key."""
    return docs.withColumn("_row", F.concat(F.hex(F.xxhash64(*docs.columns)), F.hex(F.xxhash64(F.lit(1), *docs.columns))))


def _without(keyed: DataFrame, rejected: DataFrame, label: str) -> DataFrame:
    """``keyed`` without the rows that ``rejected`` names, and without their key."""
    with small_batches(keyed.sparkSession):
        keys = stored(rejected.select("_row").distinct(), label)
    return keyed.join(keys, "_row", "left_anti").drop("_row")


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop texts without a letter, and those with less than half of their letters in one language.

    Languages are learned from the labelled rows. Without any, no language is known to differ from
    the wanted ones, so all texts with a letter stay.
    """
    model = language.fit(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    keyed = _keyed(docs)
    found = language.identify(keyed, model, id_col="_row")
    return _without(keyed, found.where((F.col("lang_pred") == language.UNKNOWN) | (F.col("score") < 0.5)), "unknown-language")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Remove lines that an earlier document has, and documents of which no word is left."""
    left = lines.remove_repeated_lines(docs)
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return left.where((F.col("removed_lines") == 0) | F.col("text").rlike(r"\S")).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near copies, the same one in every run."""
    keyed = _keyed(docs)
    groups = simhash.simhash_groups(keyed, width=3, max_bits=3, id_col="_row")
    groups = stored(groups.groupBy("_row", "component_id").count(), "near-duplicate-groups")
    # Equal rows share a key. Of those that are kept, one row is enough.
    repeated = groups.where("_row = component_id AND count > 1").select("_row")
    one_each = keyed.join(repeated, "_row", "left_semi").dropDuplicates(["_row"]).drop("_row")
    return _without(keyed, groups.where("_row <> component_id OR count > 1"), "near-duplicates").unionByName(one_each)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    keyed = _keyed(docs)
    found = decontamination.benchmark_overlap(keyed, read_table(spark, tables, "benchmark"), width=10, id_col="_row")
    return _without(keyed, found.where("n_hit > 0"), "contaminated")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Place every document, cut into pieces where it is long, in sequences of 1024 tokens."""
    return packing.pack(tokens.token_pieces(docs, 1024, 2), 1024)


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the table ``documents`` of a folder."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
