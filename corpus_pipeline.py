"""Five-stage pipeline that converts raw documents into training token shards using ``ledgerloom.llm``.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the dataset directory. All stages except
the last return rows of ``docs`` with the input schema unchanged, regardless of column names. Every stage
returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.llm.contamination import drop_contaminated
from ledgerloom.llm.frames import store
from ledgerloom.llm.jaccard import drop_near_duplicates
from ledgerloom.llm.language import LanguageModel
from ledgerloom.llm.queries import read_table, build_standard_mix, build_token_manifest
from ledgerloom.scratch import materialized


def keep_clear_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identification model on the labelled documents and drop low-confidence documents.

    Also drops rows whose text is null or has no letters. Rows are not dropped for a null id, label or source.
    """
    return LanguageModel.fit(docs).drop_rejected(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the least id of each group of near duplicates, once. Wordless texts and null ids are in no group."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Decontaminate the corpus by dropping only rows whose text contains an item from the dataset's benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents so each source, including null, meets its target weight. Drops texts with no words."""
    return build_standard_mix(docs).documents()


def write_token_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write all rows, including duplicates, to token shards in the shared directory and return the manifest."""
    return build_token_manifest(docs)


STAGES = [
    ("language_id", keep_clear_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", remove_benchmark_leaks),
    ("source_mix", mix_to_weights),
    ("token_shards", write_token_shards),
]


@materialized("token_manifest")
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents. Each stage's output is written as Parquet and read by the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
