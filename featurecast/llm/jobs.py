"""The corpus operators over a folder of tables.

Each job reads its whole table and returns one row per input row unless it
says otherwise. Texts, token ids and vectors are reduced to counts and digests
here; the operators' own modules return them in full.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurecast.llm import (
    bpe,
    embedding_duplicates,
    language_id,
    main_text,
    mixing,
    near_duplicates,
    personal_data,
    repeated_passages,
    token_files,
    url_filter,
    vector_search,
)
from featurecast.session import new_output_dir

#: Hosts and paths that are blocked or allowed whatever terms a URL holds.
URL_RULES = (
    url_filter.Rule("net", "/", "block"),
    url_filter.Rule("example.net", "/en/", "allow"),
    url_filter.Rule("example.com", "/de/", "block"),
    url_filter.Rule("org", "/fr/", "allow"),
)


def vocabulary_path(path: str | None = None) -> str:
    """The BPE vocabulary file: the given one, or the 49k word vocabulary in the folder TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def identify_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned from the labels of four fifths of them."""
    return language_id.identify_languages(spark.read.parquet(f"{sf_dir}/documents.parquet"))


def group_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 of 100 two-word shingles."""
    return near_duplicates.find_near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"), size=2, percent=80)


def find_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and positions of the personal data in every document."""
    found = personal_data.find_personal_data(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    known = list(personal_data.PATTERNS)
    return found.select(
        "doc_id", *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in known],
        F.sha2(personal_data.listed(known).cast("binary"), 256).alias("base_sha256"),
        personal_data.listed(personal_data.KINDS).alias("spans"))


def mix_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A mixture as large as the corpus in which sources are as even as two repeats allow."""
    mixed = mixing.mix_sources(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return mixed.select("doc_id", "source", "n_tokens", "epoch", "turn", "weight")


def encode_and_decode(spark: SparkSession, sf_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token count and digests of ids and decoded text of every document."""
    definition = bpe.read_definition(vocabulary_path(vocabulary))
    coded = spark.read.parquet(f"{sf_dir}/documents.parquet").select(
        "doc_id", bpe.encoded_and_decoded(F.col("text"), definition).alias("coded"))
    return coded.select(
        "doc_id", (F.octet_length("coded.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("coded.ids", 256).alias("ids_sha256"), F.sha2("coded.decoded", 256).alias("decoded_sha256"))


def write_and_read_token_ids(spark: SparkSession, sf_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Place, length and checksum of every document's ids, read back from the files written."""
    path = new_output_dir(spark, "token_files")
    definition = bpe.read_definition(vocabulary_path(vocabulary))
    token_files.write_token_files(spark.read.parquet(f"{sf_dir}/documents.parquet"), path, definition)
    return token_files.read_token_files(spark, path)


def extract_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Article text of every web page and its length."""
    found = main_text.extract_main_text(spark.read.parquet(f"{sf_dir}/pages.parquet"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def group_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of vectors with equal label and a cosine of at least 0.93."""
    return embedding_duplicates.group_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))


def search_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, by inner product."""
    return vector_search.search(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)


def remove_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's text without passages that an earlier document has."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return repeated_passages.remove_repeated_passages(docs)


def judge_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether to keep every web page, by rules for its host and path or else by the terms in its URL."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url")
    return url_filter.judge_urls(pages, URL_RULES).drop("url")
