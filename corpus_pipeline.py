"""From raw documents to packed training sequences.

Each stage takes what the one before it kept, as a table of documents; the last
returns where every piece of every document goes.  A stage's result is written
before the next one reads it.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkweave.llm.decontamination import find_benchmark_passages
from linkweave.llm.joins import join_texts
from linkweave.llm.near_duplicates import near_duplicate_components
from linkweave.llm.packing import pack_pieces, token_pieces
from linkweave.llm.quality_rules import base_failed, keeps, rules_from_labels, text_statistics, with_counts
from linkweave.llm.repeated_passages import remove_repeated_passages
from linkweave.llm.tokens import vocabulary_definition
from linkweave.session import Workspace
from linkweave.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, mostly repeated, or that the rules
    learned from the labelled documents reject."""
    labels = read_table(spark, sf_dir, "labels")
    labelled = join_texts(docs.select("doc_id", "text"), labels.select("doc_id"), "doc_id", "left_semi")
    rules = rules_from_labels(text_statistics(labelled), labels)
    name = "_counts"
    while name in docs.columns:
        name = f"_{name}"
    counted = with_counts(docs, name)
    return counted.filter(~base_failed(f"{name}.") & keeps(rules, f"{name}.")).select(*docs.columns)


def _with_row_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """Add a key that only rows with the same doc_id and text share, and its name."""
    name = "_row_key"
    while name in docs.columns:
        name = f"_{name}"
    return docs.withColumn(name, F.xxhash64(F.col("doc_id").isNull(), "doc_id", "text")), name


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that share four fifths of their five-word shingles, keep the
    one with the smallest id, or one without an id if none has one.  Of rows
    with the same id and text one stays."""
    work = Workspace(spark, "near-copies")
    keyed, key = _with_row_key(docs)
    components = near_duplicate_components(keyed.select(F.col(key).alias("doc_id"), "text"), words=5, percent=80)
    components = components.groupBy(F.col("doc_id").alias(key)).agg(F.min("component_id").alias("component"), F.count("*").alias("n"))
    rows = work.save(components.join(keyed.select(key, "doc_id").distinct(), key), "rows")
    best = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", key))
    first = rows.groupBy("component").agg(best.alias("best")).select(f"best.{key}", F.lit(True).alias("first"))
    # Most rows stay as they are; only copies and repeated rows are looked up.
    others = work.save(rows.join(first, key, "left").filter("first IS NULL OR n > 1").select(key, "first"), "others")
    once = join_texts(keyed, others.select(key), key, "left_anti")
    repeated = join_texts(keyed, others.filter("first").select(key), key, "left_semi").dropDuplicates([key])
    return once.select(*docs.columns).union(repeated.select(*docs.columns))


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 400 bytes that recur out of the texts; a character that a
    cut goes through is left out.  n_chars, if there, counts the new text."""
    @F.pandas_udf("string")
    def decoded(kept: pd.Series) -> pd.Series:
        return kept.map(lambda x: bytes(x).decode("utf-8", "ignore"))

    found = remove_repeated_passages(docs, length=400)
    found = found.withColumn("text", F.when(F.size("removed") > 0, decoded("kept")).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.when(F.size("removed") > 0, F.char_length("text")).otherwise(F.col("n_chars"))
                                 .cast(docs.schema["n_chars"].dataType))
    return found.select(*docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, verbatim or slightly edited."""
    keyed, key = _with_row_key(docs)
    leaks = find_benchmark_passages(keyed.select(F.col(key).alias("doc_id"), "text"), read_table(spark, sf_dir, "benchmark"))
    leaks = Workspace(spark, "leaks").save(leaks.select(F.col("doc_id").alias(key)).distinct(), "documents")
    return join_texts(keyed, leaks, key, "left_anti").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document's tokens in sequences of 2,048."""
    # Executors still hold what earlier stages needed, so less text is taken at once.
    pieces = token_pieces(docs, vocabulary_definition(), words_bytes=1 << 19)
    return pack_pieces(pieces.select("doc_id", "piece", "start", "length"))


STAGES = [
    ("quality rules", keep_good_texts),
    ("near-duplicates", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("benchmark decontamination", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    work, docs = Workspace(spark, "corpus"), read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = work.save(stage(spark, docs, sf_dir), name.replace(" ", "-"))
        work.drop(keep=1)
    return docs
