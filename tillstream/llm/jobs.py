"""Corpus jobs that each apply one operator to a full input table with production settings.

`data_dir` holds the Parquet tables `documents` (doc_id, text, lang, source, n_chars), `labels`
(doc_id, toxic) and `embeddings` (vec_id, embedding). Results contain digests instead of large
values so that runs can be compared. Vocabularies are read from `tokenizer_dir` or `$TOKENIZER_DIR`.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm import (
    bpe,
    exact_dedup,
    language,
    multi_index,
    packing,
    pii,
    secret_scan,
    sharding,
    simhash,
    spans,
    toxicity,
)
from tillstream.llm.batches import TOKEN_ID_DTYPE

PACKING_TOKENIZER = "word_bpe_49k.json"
SEPARATOR_ID = 1
BPE_RANKS = "byte_bpe_multi_50k.tiktoken"
NUM_NEIGHBOURS = 20
QUERY_STRIDE = 20
TOXICITY_THRESHOLD = 0.3
NUM_SHARDS = 40
SHARD_DIMENSIONS = ("lang", "source", "n_chars")

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 2 MB, unless the session already sets a limit."""
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, "2m")


def read_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    limit_arrow_batches(spark)
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def _resolve_vocabulary_path(filename: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def _in_fold(fold: int, folds: int) -> Column:
    """Return whether `doc_id` hashes to the given fold. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds).eqNullSafe(
        fold
    )


def pack_documents(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Run `packing.pack` with production settings, adding a checksum of each segment's ids."""
    tokenizer_file = _resolve_vocabulary_path(PACKING_TOKENIZER, tokenizer_dir)
    return packing.pack(documents, tokenizer_file, SEPARATOR_ID).select(
        *("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"),
        *("sequence_id", "offset", "window", "step_id", "ids"),
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into sequences of 128, 512 and 2048 tokens, returning one row per segment."""
    return pack_documents(read_table(spark, data_dir), tokenizer_dir).drop("ids")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find credentials, private keys and signed tokens in every document."""
    findings = secret_scan.find_secrets(read_table(spark, data_dir))
    return spans.summarize(findings, secret_scan.BASE_KINDS)


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 embeddings with the largest inner product for every twentieth embedding."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0)
    return multi_index.search(multi_index.build_index(vectors), queries, NUM_NEIGHBOURS)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transitively cluster documents whose SimHash fingerprints are within Hamming distance 4."""
    clusters = simhash.find_near_duplicates(read_table(spark, data_dir))
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document with byte-level BPE, returning digests of both results."""
    ranks = bpe.load_ranks(_resolve_vocabulary_path(BPE_RANKS, tokenizer_dir))
    return bpe.round_trip(read_table(spark, data_dir), ranks).select(
        "doc_id",
        (F.octet_length("ids") / TOKEN_ID_DTYPE.itemsize)
        .cast("long")
        .alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document and mark its toxic spans, holding out a quarter of the labels."""
    documents = read_table(spark, data_dir)
    held_out = _in_fold(2, folds=4)
    model = toxicity.fit_model(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    offsets = F.transform("spans", lambda span: F.concat_ws(":", span.start, span.end))
    return toxicity.score_toxicity(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        F.array_join(offsets, ",").alias("spans"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find PII in every document: addresses and card, phone, bank and identity numbers."""
    return spans.summarize(
        pii.find_personal_data(read_table(spark, data_dir)), pii.BASE_KINDS
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a third of the labels."""
    documents = read_table(spark, data_dir)
    held_out = _in_fold(1, folds=3)
    predictions = language.identify_languages(
        documents, language.fit_filters(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards of near-equal byte size, co-locating similar documents."""
    assignments = sharding.assign_shards(
        read_table(spark, data_dir), SHARD_DIMENSIONS, shards=NUM_SHARDS
    )
    return assignments.select(
        *("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that match after whitespace normalization, and select the one to keep."""
    return exact_dedup.find_exact_duplicates(read_table(spark, data_dir))
