"""Jobs over a folder of corpus tables: each applies one operator to all of ``documents``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airstar.llm.attention_lm import score_texts
from airstar.llm.exact_dedup import exact_duplicates
from airstar.llm.language import identify_languages
from airstar.llm.mixing import mix
from airstar.llm.near_dedup import near_duplicates
from airstar.llm.packing import pack
from airstar.llm.personal_data import BASE_KINDS as PERSONAL_KINDS
from airstar.llm.personal_data import find_personal_data
from airstar.llm.quality import score_quality
from airstar.llm.secrets import BASE_KINDS as SECRET_KINDS
from airstar.llm.secrets import find_secrets
from airstar.llm.sharding import balanced_shards
from airstar.llm.spans import listed, of_kinds


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def tokenizer_path() -> str:
    """The byte-level vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _fold(doc_id: str, parts: int) -> Column:
    """A fixed number below ``parts`` for each document, by its id."""
    return F.crc32(F.col(doc_id).cast("string")) % parts


def predict_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labelled ones."""
    held_out = _fold("doc_id", 4) == 2
    found = identify_languages(documents(spark, tables_dir), held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def deduplicate_exactly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of equal texts that each document is in, and whether it stays."""
    return exact_duplicates(documents(spark, tables_dir))


def scan_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and places of secrets in every document, and how many of them look live."""
    found = find_secrets(documents(spark, tables_dir))
    base = of_kinds(F.col("spans"), *SECRET_KINDS)
    return found.select(
        "doc_id",
        *(F.size(of_kinds(base, kind)).cast("long").alias(f"n_{kind}") for kind in SECRET_KINDS),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"),
    )


def filter_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of every document, and whether it stays."""
    found = score_quality(documents(spark, tables_dir))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return found.select(*first, "quality")


def pack_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents' tokens as pieces of training sequences of at most 1024 tokens."""
    packed = pack(documents(spark, tables_dir), tokenizer_path())
    crc = F.crc32("ids").alias("ids_crc32")
    return packed.select("doc_id", "start", "length", crc, "doc_tokens", "sequence_id", "offset")


def scan_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and places of personal data in every document."""
    found = find_personal_data(documents(spark, tables_dir))
    grouped = F.concat(*(of_kinds(F.col("spans"), kind) for kind in PERSONAL_KINDS))
    every = F.concat(grouped, F.filter("spans", lambda s: ~s["kind"].isin(*PERSONAL_KINDS)))
    return found.select(
        "doc_id",
        *(F.size(of_kinds(F.col("spans"), kind)).cast("long").alias(f"n_{kind}") for kind in PERSONAL_KINDS),
        F.sha2(listed(grouped), 256).alias("base_sha256"),
        listed(every).alias("spans"),
    )


def score_language_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document, learned from six sevenths of them."""
    return score_texts(documents(spark, tables_dir), _fold("doc_id", 7) == 2, tokenizer_path())


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of sources weighted 1, 2, 3 in turn takes."""
    return mix(documents(spark, tables_dir)).select("doc_id", "size", "source_size", "target", "taken")


def deduplicate_nearly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near duplicates that each document is in."""
    return near_duplicates(documents(spark, tables_dir))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document in eight contiguous shards of nearly equal bytes."""
    return balanced_shards(documents(spark, tables_dir), 8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
