"""The corpus operations with their production settings, over a folder of tables.

Each function takes (spark, folder) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import alignment, decontamination, divergence, language, licenses, lines, packing, passages, quality, secrets, sharding, simhash, tokens, toxicity
from cohortlens.sources.tables import read_table


def shard_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Split all documents into 40 contiguous shards of near-equal bytes."""
    placed = sharding.byte_shards(read_table(spark, tables, "documents"), 40)
    return placed.withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")}).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Group documents whose SimHash over 3-word shingles differs in at most 3 bits."""
    return simhash.simhash_groups(read_table(spark, tables, "documents"), width=3, max_bits=3)


def secret_findings(spark: SparkSession, tables: str) -> DataFrame:
    """Credentials in every document: counts by kind, and all spans as ``kind:start:end``."""
    found = secrets.scan_secrets(read_table(spark, tables, "documents"))

    def count(kind: str):
        return F.size(F.filter("found", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")

    spans = F.array_join(F.transform("found", lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans")
    )


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Pack all documents, tokenized and closed with id 2, into sequences of 1024 tokens."""
    return packing.pack(tokens.token_pieces(read_table(spark, tables, "documents"), 1024, 2), 1024)


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Label every document's language; a third of the documents is held out of the training."""
    docs = read_table(spark, tables, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1
    found = language.identify(docs, language.fit(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")


def benchmark_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Words of each document that repeat 10 or more words in a row of a benchmark item."""
    found = decontamination.benchmark_overlap(
        read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"), width=10
    )
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def license_notices(spark: SparkSession, tables: str) -> DataFrame:
    """Licence notices in all documents, also those wrapped or among other sentences."""
    return licenses.license_notices(read_table(spark, tables, "documents")).drop("named")


def labelled_documents(spark: SparkSession, tables: str, chosen: str) -> DataFrame:
    """All documents with a ``quality`` label, chosen by it and by ``part`` (0 to 9, from the id)."""
    part = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(10))
    labels = read_table(spark, tables, "labels").withColumn("part", part).where(chosen).select("doc_id", "quality")
    # Only texts that may have such a label are shuffled, where there are too many labels to broadcast.
    texts = lines.among(read_table(spark, tables, "documents").select("doc_id", "text"), labels, "doc_id")
    return texts.join(labels, "doc_id")


def quality_rule(spark: SparkSession, tables: str) -> tuple[list[float], float]:
    """Weights and least ratio for ``quality.assess``, learned from all labels but those of part 9.

    The least ratio needs good documents that the weights have not seen: those of part 8.
    """
    trusted = labelled_documents(spark, tables, "quality = 1 AND part < 8")
    weights = quality.likelihood_ratio(trusted, read_table(spark, tables, "documents"))
    return weights, quality.least_ratio(labelled_documents(spark, tables, "quality = 0 AND part < 9 OR quality = 1 AND part = 8"), weights)


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Text statistics of every document and whether it is good enough to keep."""
    return quality.assess(read_table(spark, tables, "documents"), *quality_rule(spark, tables)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "ratio"
    )


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Remove from all documents every run of 20 or more words that occurs earlier."""
    found = passages.remove_repeated_passages(read_table(spark, tables, "documents"), width=20)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def deduplicated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """All documents without the lines that repeat an earlier one, up to one word edit."""
    return lines.remove_repeated_lines(read_table(spark, tables, "documents")).select("doc_id", "removed_lines", "text")


def token_alignment(spark: SparkSession, tables: str) -> DataFrame:
    """How the byte-level and the sentence-piece vocabulary cut every document, and where they overlap."""
    files = []
    for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model"):
        with open(tokens.tokenizer_path(name), "rb") as f:
            files.append(f.read())
    return alignment.token_overlap(read_table(spark, tables, "documents"), *files).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )


def source_divergence(spark: SparkSession, tables: str) -> DataFrame:
    """How far the wording of each source is from that of the others, and its 200 most telling terms."""
    return divergence.source_divergence(read_table(spark, tables, "documents"), top=200)


#: Labelled documents of each kind that the toxicity model learns from; at most about as many.
TOXICITY_DOCS = 10_000


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score every document for toxicity; a fifth of the documents is held out of the training."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0
    docs, labels = read_table(spark, tables, "documents"), read_table(spark, tables, "labels").where(~held_out)
    n = dict(labels.groupBy("toxic").count().collect())
    labels = labels.sampleBy("toxic", {k: min(1.0, TOXICITY_DOCS / n[k]) for k in n if k is not None}, seed=0)
    model = toxicity.fit(docs.join(F.broadcast(labels.select("doc_id", "toxic")), "doc_id"), TOXICITY_DOCS)
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "clauses"
    )
