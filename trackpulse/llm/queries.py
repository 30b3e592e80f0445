"""Queries that run the corpus operators on a data directory's tables with standard parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
)

from trackpulse.llm import (
    bpe,
    language_model,
    neighbours,
    packing,
    quality,
    repeats,
    simhash,
    url_filter,
)
from trackpulse.llm.sharding import NumberedCorpus
from trackpulse.llm.vocabulary import Vocabulary
from trackpulse.operators.sizing import repartition_for_parallelism
from trackpulse.sources.inputs import create_small_dataframe, table_path

PACKING_TOKENIZER = "byte_bpe_50k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
END_OF_DOCUMENT_ID = 1
SHARDS = 8
QUERY_ID_STEP = 100
RELAXATION = 1.5

# URL filter rules as (host, path, verdict) tuples.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return repartition_for_parallelism(
        spark.read.parquet(table_path(data_dir, "documents"))
    )


def list_packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenise and pack ``docs``, returning each chunk with its token ids and their checksum."""
    vocabulary = Vocabulary.from_tokenizer_file(
        _resolve_tokenizer_path(tokenizer_dir, PACKING_TOKENIZER)
    )
    sequences = packing.pack_texts(docs, vocabulary, END_OF_DOCUMENT_ID)
    return packing.pieces(sequences).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "size_class",
        "ids",
    )


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each chunk."""
    return list_packed_pieces(read_documents(spark, data_dir), tokenizer_dir).drop(
        "ids"
    )


def evaluate_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it meets its language and source's thresholds."""
    docs = read_documents(spark, data_dir)
    return quality.evaluate_quality(docs, carry=["doc_id"])


def encode_and_decode(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    vocabulary = Vocabulary.from_ranks_file(
        _resolve_tokenizer_path(tokenizer_dir, MULTILINGUAL_RANKS)
    )
    return bpe.round_trip(read_documents(spark, data_dir), vocabulary).select(
        "doc_id",
        (length("ids") / bpe.ID_TYPE.itemsize).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def score_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on an 80% split of the corpus."""
    docs = read_documents(spark, data_dir)
    is_held_out = (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(1)
    model = language_model.train(docs.filter(~is_held_out))
    return language_model.score(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def shuffle_into_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in one of eight shards, balanced by row count."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select(
        "doc_id", "text"
    )
    text = coalesce("text", lit(""))
    sharded_df = NumberedCorpus.of(docs).deal(SHARDS)
    return sharded_df.select(
        "doc_id",
        (octet_length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def remove_repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines and passages, returning each cleaned document and its removed spans."""
    return repeats.remove_duplicate_spans(
        read_documents(spark, data_dir).select("doc_id", "text")
    )


def classify_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL against ``URL_RULES``; pages that match no rule are allowed."""
    rules = create_small_dataframe(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    pages = spark.read.parquet(table_path(data_dir, "pages")).select("page_id", "url")
    return url_filter.classify_urls(pages, url_filter.build_index(rules)).drop("url")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of every hundredth vector, excluding self-matches."""
    embeddings = spark.read.parquet(table_path(data_dir, "embeddings"))
    queries = embeddings.filter(col("vec_id") % QUERY_ID_STEP == 0)
    neighbours_df = neighbours.search(
        neighbours.build_index(embeddings), queries, relaxation=RELAXATION
    )
    return neighbours_df.withColumnRenamed("distance", "score")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def _resolve_tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
