"""Queries that apply each operator to a whole dataset, as functions of ``(spark, data_dir)``.

``data_dir`` contains ``documents.parquet``, ``embeddings.parquet`` and ``benchmark.parquet``.
"""

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, octet_length, sha2

from ledgerloom.llm.contamination import build_contamination_report
from ledgerloom.llm.frames import text_bytes
from ledgerloom.llm.jaccard import near_duplicate_groups
from ledgerloom.llm.language import LanguageModel
from ledgerloom.llm.mixing import Mix, SizedCorpus
from ledgerloom.llm.passages import remove_passages
from ledgerloom.llm.repeats import remove_duplicate_substrings
from ledgerloom.llm.scoring import CorpusModel
from ledgerloom.llm.search import quantize_embeddings, find_top_k_matches
from ledgerloom.llm.sharding import assign_slots, build_uniform_tree, locate
from ledgerloom.llm.token_shards import TokenShards
from ledgerloom.scratch import new_scratch_folder
from ledgerloom.sources.storage import literal_path

NUM_SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
SOURCE_WEIGHTS = (5, 2, 1)
QUERY_SAMPLE_INTERVAL = 100


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(
        literal_path(f"{str(data_dir).rstrip('/')}/{name}.parquet")
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, with a fifth of the labels held out so that accuracy can be measured."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", _is_in_fold(5, 0)
    )
    predictions = LanguageModel.fit(docs.filter("NOT held_out")).predict(docs)
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "margin", "rejected"
    )


def dedupe_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that nearly duplicate an earlier document's, and report removal counts per document."""
    deduplicated = remove_passages(read_table(spark, data_dir, "documents"))
    return deduplicated.withColumn("kept_sha256", sha2("text", 256)).drop("text")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 40 shards by id, and report its assignment if a 41st shard were added."""
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text_bytes()).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(text_bytes()).alias("text_crc32"),
        lit("key").alias("law"),
    )
    resharded = locate(records, build_uniform_tree(NUM_SHARDS + 1)).withColumnRenamed(
        "shard", "grown_shard"
    )
    assignments = assign_slots(
        resharded, build_uniform_tree(NUM_SHARDS), ties=["size", "text_crc32"]
    )
    return assignments.select(
        *records.columns, "shard", "slot", "grown_shard", "region", "rack"
    )


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token shards and return a per-document manifest."""
    return build_token_manifest(read_table(spark, data_dir, "documents"))


def build_token_manifest(docs: DataFrame) -> DataFrame:
    """Write token shards to the shared scratch folder, and read back each document's offset, length and checksum."""
    shards = TokenShards.write(
        docs, new_scratch_folder(docs.sparkSession, "token_shards").address
    )
    return shards.documents().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model trained on six of seven folds, alongside a word-frequency baseline."""
    docs = read_table(spark, data_dir, "documents")
    model = CorpusModel.fit(docs.filter(~_is_in_fold(7, 2)))
    count_columns = [
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
    ]
    return model.score(docs).select(
        "doc_id",
        _is_in_fold(7, 2),
        *count_columns,
        "base_score",
        "score",
        "bits_per_byte",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each embedding whose id is divisible by 100, find its ten nearest neighbours by inner product, excluding itself."""
    vectors = quantize_embeddings(read_table(spark, data_dir, "embeddings"))
    return find_top_k_matches(
        vectors.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0), vectors
    )


def dedupe_byte_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 100-byte substring that has occurred before, and report removal counts per document."""
    deduplicated = remove_duplicate_substrings(read_table(spark, data_dir, "documents"))
    return deduplicated.withColumn("kept_sha256", sha2("kept", 256)).drop("kept")


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words the standard mix samples from each document."""
    usage = build_standard_mix(read_table(spark, data_dir, "documents")).usage()
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


def build_standard_mix(docs: DataFrame) -> Mix:
    """Build a corpus-sized mix with source weights 5, 2, 1, 5, ... assigned in name order, nulls last."""
    corpus = SizedCorpus(docs)
    return corpus.mix(dict(zip(corpus.source_sizes, cycle(SOURCE_WEIGHTS))))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents linked, directly or transitively, by a Jaccard similarity of at least 0.75 on five-word shingles."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def find_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains an exact or near duplicate of a benchmark item."""
    return build_contamination_report(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def _is_in_fold(num_folds: int, fold: int) -> Column:
    """Return whether a document is in ``fold``, based on the CRC32 of its id as a string. Null ids are in no fold."""
    return (
        (crc32(col("doc_id").cast("string").cast("binary")) % num_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )
