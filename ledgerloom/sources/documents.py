"""Decode documents into words with coordinates across the cluster, reporting unreadable documents separately.

PDF layout analysis costs far more per page than opening the file, so one consolidated statement could become
a straggler task. The first pass therefore decodes only each document's first split of pages, which covers
most documents entirely, and records the page count. A second pass distributes the remaining splits of long
documents. Word dumps do not support seeking to a page, so they are decoded once, in full, in the first pass.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha2
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerloom.operators.merging import find_duplicate_rows
from ledgerloom.operators.skew import lookup, spread
from ledgerloom.scratch import materialize
from ledgerloom.sources import decoders
from ledgerloom.sources.decoders import Decoder, decode_statement
from ledgerloom.sources.folders import read_files

cloudpickle.register_pickle_by_value(decoders)

PAGES_PER_SPLIT = 32
# Each split needs its own copy of the file content, so very long documents get larger splits instead of more splits.
MAX_SPLITS_PER_DOCUMENT = 64


@dataclass(frozen=True)
class DecodedDocuments:
    """Decoding result: the words and keys of readable documents, and the keys and errors of unreadable ones."""

    words: DataFrame
    readable: DataFrame
    unreadable: DataFrame


def decode_objects(
    objects: DataFrame, decoder: Decoder = decode_statement
) -> DecodedDocuments:
    """Decode a DataFrame of (source_file, content) rows."""
    return _decode(
        objects,
        lambda splits: spread(
            objects.join(splits, "source_file"), "source_file", "start"
        ),
        decoder,
    )


def decode_files(
    files: DataFrame, folder: str, decoder: Decoder = decode_statement
) -> DecodedDocuments:
    """Read and decode the listed files from ``folder``."""
    return _decode(
        read_files(files, folder),
        lambda splits: read_files(files.join(splits, "source_file"), folder),
        decoder,
    )


def find_duplicate_uploads(objects: DataFrame) -> DataFrame:
    """Return non-empty objects whose content duplicates an older object. Shuffles digests instead of content."""
    digests = (
        objects.where("length(content) > 0")
        .withColumn("digest", sha2("content", 256))
        .drop("content")
    )
    duplicates = find_duplicate_rows(
        digests, ["digest"], ["last_modified", "source_file"]
    )
    return duplicates.select(
        "source_file", col("original.source_file").alias("original_file"), "copies"
    )


def _decode(
    documents: DataFrame,
    add_content: Callable[[DataFrame], DataFrame],
    decoder: Decoder,
) -> DecodedDocuments:
    pages = _decode_splits(
        documents.selectExpr("*", "0 AS start", f"{PAGES_PER_SPLIT} AS stop"), decoder
    )
    long_documents = pages.where("page_count > pages_decoded")
    if not long_documents.count():
        return _build_decoded_documents(pages, _get_decode_errors(pages))

    split_size = (
        f"greatest({PAGES_PER_SPLIT}, ceil(page_count / {MAX_SPLITS_PER_DOCUMENT}))"
    )
    offsets = long_documents.selectExpr(
        "*", f"explode(sequence(pages_decoded, page_count - 1, {split_size})) AS start"
    )
    splits = materialize(
        offsets.selectExpr("source_file", "start", f"start + {split_size} AS stop"),
        "page_runs",
    )
    pages = pages.union(_decode_splits(add_content(splits), decoder))
    # If any split fails to decode, treat the whole document as unreadable.
    unreadable = materialize(
        _get_decode_errors(pages)
        .groupBy("source_file")
        .agg(F.min("reason").alias("reason")),
        "unreadable",
    )
    return _build_decoded_documents(
        lookup(pages, unreadable, "source_file", "left_anti"), unreadable
    )


def _decode_splits(splits: DataFrame, decoder: Decoder) -> DataFrame:
    decode = partial(decoders.decode_batches, decoder=decoder)
    schema = from_arrow_schema(decoders.PAGES_SCHEMA)
    return materialize(
        splits.select("source_file", "content", "start", "stop").mapInArrow(
            decode, schema
        ),
        "pages",
    )


def _get_decode_errors(pages: DataFrame) -> DataFrame:
    return pages.where("problem IS NOT NULL").selectExpr(
        "source_file", "problem AS reason"
    )


def _build_decoded_documents(
    pages: DataFrame, unreadable: DataFrame
) -> DecodedDocuments:
    words = pages.selectExpr(
        "source_file", "page", "posexplode(words) AS (index, word)"
    )
    return DecodedDocuments(
        words=words.selectExpr(
            "source_file", "page", "index + 1 AS word_seq", "word.*"
        ),
        readable=pages.where("page_count IS NOT NULL").select("source_file"),
        unreadable=unreadable,
    )
