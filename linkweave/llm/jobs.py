"""Corpus jobs over a folder of tables: each takes (spark, folder)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkweave.llm.conversation_trie import conversation_trie
from linkweave.llm.decontamination import find_benchmark_passages
from linkweave.llm.language_id import identify_languages, train_language_model
from linkweave.llm.main_text import extract_main_text
from linkweave.llm.near_duplicates import near_duplicate_components
from linkweave.llm.packing import pack_pieces, token_pieces
from linkweave.llm.quality_rules import base_failed, keeps, rules_from_labels, text_statistics
from linkweave.llm.repeated_passages import remove_repeated_passages
from linkweave.llm.token_counts import count_tokens, unigram_pieces
from linkweave.llm.token_shards import read_token_shards, write_token_shards
from linkweave.llm.tokenizer_alignment import align_tokenizers, tokenizer_definitions
from linkweave.llm.tokens import vocabulary_definition
from linkweave.llm.toxicity import labelled_sample, score_toxicity, train_toxicity_model
from linkweave.llm.warc import read_pages, write_pages
from linkweave.session import Workspace, scratch_path
from linkweave.sources.tables import read_table


def pack_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's token pieces with their place in sequences of 2,048."""
    pieces = token_pieces(read_table(spark, folder, "documents"), vocabulary_definition(tokenizer_dir))
    return pack_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def encode_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents to compressed token shards and describe what they hold."""
    path = scratch_path(spark, "token-shards")
    write_token_shards(read_table(spark, folder, "documents"), vocabulary_definition(tokenizer_dir), path)
    return read_token_shards(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def link_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share four fifths of their word pairs."""
    return near_duplicate_components(read_table(spark, folder, "documents"), words=2, percent=80)


def cut_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that recur."""
    found = remove_repeated_passages(read_table(spark, folder, "documents"), length=400)
    size = F.octet_length(F.coalesce("text", F.lit(""))).cast("bigint")
    return found.select("doc_id", size.alias("n_bytes"), (size - F.octet_length("kept")).alias("n_removed"),
                        F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def _fold(folds: int) -> Column:
    """The part of a document in cross-validation."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a third of them is held out of training."""
    docs = read_table(spark, folder, "documents")
    model = train_language_model(docs.filter(_fold(3) != 1))
    return identify_languages(docs, model).select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score")


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether the learned rules keep it."""
    statistics = Workspace(spark, "quality").save(text_statistics(read_table(spark, folder, "documents")), "statistics")
    rules = rules_from_labels(statistics, read_table(spark, folder, "labels"))
    return statistics.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                             base_failed().alias("base_failed"), (~base_failed() & keeps(rules)).alias("kept"))


def count_document_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How many unigram tokens every document has."""
    return count_tokens(read_table(spark, folder, "documents"), unigram_pieces(tokenizer_dir))


def find_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items in documents, verbatim or with a fifth of the words edited."""
    return find_benchmark_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def rate_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document; a fifth of them is held out of training."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    labelled = Workspace(spark, "toxicity").save(labelled_sample(docs, labels.filter(_fold(5) != 0)), "labelled")
    scores = score_toxicity(docs, train_toxicity_model(labelled))
    return scores.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def extract_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every stored page."""
    return extract_main_text(read_table(spark, folder, "pages"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all stored pages to WARC archives and describe the records read back."""
    path = scratch_path(spark, "archives")
    write_pages(read_table(spark, folder, "pages"), path)
    return read_pages(spark, path).select(F.col("page_id").cast("bigint").alias("page_id"), "payload_bytes", "payload_digest",
                                          "record_type", F.col("refers_to").cast("bigint").alias("refers_to"))


def share_conversation_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """The prefix tree of conversations, each rebuilt on the beginning of the
    first of its five neighbours."""
    turns = read_table(spark, folder, "conversations")
    ids = turns.select("conv_id").filter("conv_id IS NOT NULL").distinct()
    plan = ids.select("conv_id", (F.col("conv_id") - F.col("conv_id") % 5).alias("base_id"),
                      (F.crc32(F.col("conv_id").cast("string").cast("binary")) % 9).alias("head"))
    return conversation_trie(turns, plan)


def align_document_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies cover every document."""
    return align_tokenizers(read_table(spark, folder, "documents"), tokenizer_definitions(tokenizer_dir))
