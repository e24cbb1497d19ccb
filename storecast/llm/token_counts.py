"""Token counts through a cache of content digests.

A count depends only on the text and the tokenizer, so it is stored under the
digest of both. A run encodes each text that the cache lacks once, however many
documents have it, and appends the new counts; later runs on overlapping data only
read them.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storecast.llm.tokenizer import ByteBpe

CACHE_SCHEMA = "digest binary, tokenizer string, n_tokens long"


def token_count(text: Column, encoder: ByteBpe) -> Column:
    """How many tokens a text has; 0 for null."""

    @F.arrow_udf("long")
    def counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([len(encoder.encode(value.as_py())) for value in batch], pa.int64())

    return counts(text)


def read_cache(spark: SparkSession, path: str, version: str) -> DataFrame:
    """The stored counts of one tokenizer version, one row per digest; empty if there is no cache yet."""
    try:
        stored = spark.read.schema(CACHE_SCHEMA).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        stored = spark.createDataFrame([], CACHE_SCHEMA)
    # Two runs at once may both have stored a digest, with the same count.
    return stored.where(F.col("tokenizer") == version).groupBy("digest", "tokenizer").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, encoder: ByteBpe, cache: str) -> DataFrame:
    """Return doc_id, n_bytes and n_tokens for every document (doc_id, text).

    ``cache`` is the folder of the stored counts, on storage that all executors see.
    Null texts count as empty: no bytes, no tokens. Repeated rows come back as often
    as they are there; other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"))
    known = read_cache(docs.sparkSession, cache, encoder.version)
    # One document stands for each digest that is missing; texts are only moved for those.
    missing = (
        rows.groupBy("digest").agg(F.min("doc_id").alias("first_id")).join(known, "digest", "left_anti").select("first_id", "digest")
    )
    chosen = rows.alias("r").join(
        missing.alias("m"), F.col("r.doc_id").eqNullSafe(F.col("m.first_id")) & (F.col("r.digest") == F.col("m.digest"))
    )
    (
        chosen.select(
            "r.digest", F.lit(encoder.version).alias("tokenizer"), token_count(F.col("r.text"), encoder).alias("n_tokens")
        )
        .write.mode("append")
        .parquet(cache)
    )
    counts = read_cache(docs.sparkSession, cache, encoder.version).drop("tokenizer")
    return (
        rows.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "digest")
        .join(counts, "digest")
        .select("doc_id", "n_bytes", "n_tokens")
    )
