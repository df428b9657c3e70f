"""The corpus operators applied to the tables of a data folder.

Each function takes the session and a folder with one Parquet table per name,
works on the whole table and returns a DataFrame.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm import byte_bpe, exact_copies, html_text, language, mixing, near_copies, packing, phrases, pseudonyms, token_counts

# Session setting with the secret that pseudonyms depend on.  A session without
# it draws one of its own, so pseudonyms then agree within the session only.
KEY_SETTING = "crease.pseudonym.key"


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/pages.parquet")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, from its text, its declared language and its source."""
    found = language.identify(documents(spark, sf_dir), declared=F.col("lang"), host=F.col("source"))
    return found.withColumn("kept", F.col("language") != language.UNKNOWN)


def page_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every web page, from its visible text, markup and address."""
    markup = F.regexp_extract("html", r"(?i)<html\b[^>]*?\slang\s*=\s*[\"']?([\w-]+)", 1)
    texts = html_text.extract_text(pages(spark, sf_dir).select("page_id", "url", "html", markup.alias("markup")))
    return language.identify(texts, "page_id", declared=F.col("markup"), host=language.host_of(F.col("url")))


def pseudonymised_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents with pseudonyms for personal numbers, dates and addresses."""
    return pseudonymise(documents(spark, sf_dir))


def pseudonymise(docs: DataFrame) -> DataFrame:
    """Pseudonyms by the session's key; ``n_chars`` follows the text."""
    conf = docs.sparkSession.conf
    if not conf.get(KEY_SETTING, ""):
        conf.set(KEY_SETTING, secrets.token_hex(32))
    key = conf.get(KEY_SETTING)
    return pseudonyms.pseudonymise_documents(docs, key).withColumn("n_chars", F.length("text").cast("long"))


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near copies among all documents: group and number of links of each."""
    return near_copies.near_copies(documents(spark, sf_dir))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Visible text of every web page."""
    return html_text.extract_text(pages(spark, sf_dir))


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return token_counts.count_tokens(documents(spark, sf_dir))


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document, decode it again and describe both."""
    return byte_bpe.token_digests(byte_bpe.encode_documents(documents(spark, sf_dir)))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return packing.pack_documents(documents(spark, sf_dir))


def document_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exact copies among all documents and which of each group stays."""
    return exact_copies.copy_groups(documents(spark, sf_dir))


def document_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The best collocations of each language among all documents."""
    return phrases.collocations(documents(spark, sf_dir))


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How often to take each document; sources weigh 3, 1 and 2 in turn."""
    return mixing.mix_sources(documents(spark, sf_dir), lambda place: F.get(F.array(F.lit(3), F.lit(1), F.lit(2)), place % 3))
