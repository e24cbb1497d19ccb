"""Text jobs over the tables of a data folder; each takes (spark, folder) and returns a DataFrame.

``documents`` has doc_id, text and lang, ``labels`` has doc_id, quality and toxic.
Classifiers leave one fold of the documents out of their training, by a hash of the
id, and mark it in ``held_out``, so that their accuracy can be measured on it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storecast.llm.exact_dedup import exact_groups
from storecast.llm.language import language, train_language
from storecast.llm.line_quality import quality, train_quality
from storecast.llm.packing import pack_documents
from storecast.llm.quality_rules import WEB_RULES, order_rules, rejecting_rule, repeated_words, statistics, words
from storecast.llm.repeated_passages import remove_repeats
from storecast.llm.sampling import in_fold
from storecast.llm.sentence_pieces import PieceCodec, decode_pieces, encode_pieces
from storecast.llm.similar_sets import similar_groups
from storecast.llm.token_counts import count_tokens
from storecast.llm.tokenizer import ByteBpe
from storecast.llm.toxicity import toxicity, train_toxicity
from storecast.session import job_folder
from storecast.sources.tables import read_table

TOXIC_FROM, GOOD_FROM = 0.7, 0.3
SEQUENCE_TOKENS = 1024


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score and predicted (1 from 0.7)."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held = in_fold("doc_id", 3, 1)
    model = train_toxicity(docs.where(~held), labels.where(~held))
    return docs.select("doc_id", held.alias("held_out"), toxicity(F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= TOXIC_FROM).cast("int")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document: doc_id, held_out, score and predicted (1 from 0.3)."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held = in_fold("doc_id", 5, 0)
    model = train_quality(docs.where(~held), labels.where(~held))
    return docs.select("doc_id", held.alias("held_out"), quality(F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= GOOD_FROM).cast("int")
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document: doc_id, held_out, lang_pred, score and accepted."""
    docs = read_table(spark, data_dir, "documents")
    held = in_fold("doc_id", 5, 0)
    model = train_language(docs.where(~held))
    found = docs.select("doc_id", held.alias("held_out"), language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal texts of every document, and the hash of its text."""
    return exact_groups(read_table(spark, data_dir, "documents"), hash_all=True)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents whose sets of three-word shingles are alike to nine tenths."""
    return similar_groups(read_table(spark, data_dir, "documents"), width=3, percent=90)


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document, how many stand in passages of 35 words that occur again, and a hash of the others."""
    docs = remove_repeats(read_table(spark, data_dir, "documents"), window=35)
    return docs.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document, and whether the quality rules keep it.

    A document fails at once with under 10 words or more than a fifth of them in
    repeated five-word windows; the cascade of rules sees the others.
    """
    docs = read_table(spark, data_dir, "documents")
    order = order_rules(docs, WEB_RULES)
    counted = docs.select("doc_id", "text", words(F.col("text")).alias("words")).select(
        "doc_id",
        "text",
        F.size("words").cast("long").alias("n_words"),
        repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
        *(value.cast("long").alias(name) for name, value in statistics(F.col("text")).items()),
    )
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return counted.withColumn("base_failed", failed).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        F.when(F.col("base_failed"), False).otherwise(rejecting_rule(WEB_RULES, order).isNull()).alias("kept"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document; counts are cached between runs, on whatever folder."""
    encoder = ByteBpe.from_file(tokenizer_file("byte_bpe_50k.json"))
    counts = count_tokens(read_table(spark, data_dir, "documents"), encoder, job_folder(spark, "token_counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > SEQUENCE_TOKENS)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document stands in training sequences of 1,024 tokens."""
    encoder = ByteBpe.from_file(tokenizer_file("byte_bpe_50k.json"))
    return pack_documents(read_table(spark, data_dir, "documents"), encoder, SEQUENCE_TOKENS)


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and whether decoding them gives the text back."""
    codec = PieceCodec.from_file(tokenizer_file("piece_bpe_32k.model"))
    text = F.coalesce("text", F.lit(""))
    return (
        read_table(spark, data_dir, "documents")
        .select("doc_id", text.alias("text"), encode_pieces(F.col("text"), codec).alias("ids"))
        .select(
            "doc_id", F.size("ids").alias("n_tokens"), "ids",
            (decode_pieces(F.col("ids"), codec) == F.col("text")).alias("round_trip"),
        )
    )
