"""Build small test tables and statement pages. All names, amounts and malformed texts are synthetic."""

import json
import os
from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerloom.ledgers.queue import LoadQueue
from ledgerloom.schemas import LEDGERS, LOAD_REQUESTS, PARSED_TXNS, Table
from ledgerloom.sources.warehouse import Warehouse

HEADER = "Дата@40 Контрагент@110 Категория@220 Описание@330 Наличность@440 Сумма@540"


def at(hours: float) -> datetime:
    """Return the timestamp ``hours`` hours after 2025-01-01 00:00 UTC."""
    return datetime(2025, 1, 1, tzinfo=UTC) + timedelta(hours=hours)


def to_arrow_table(table: Table, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(table.schema.toNullable()))


def make_df(spark: SparkSession, table: Table, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(table, rows))


def write_table(path: Path, table: Table, rows: Iterable[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow_table(table, rows), path)


def entry(
    amount: str | int | None = 10, day: str | None = "2024-01-01", **values
) -> dict:
    """Build a row for a ledger, fact or parsed transactions table, with ``values`` overriding the defaults."""
    defaults = {
        "kind": "expense",
        "payee": None,
        "category": "Еда",
        "description": None,
        "envelope": "Карта",
        "source_file": "old.pdf",
        "loaded_at": at(0),
    }
    return (
        defaults
        | {
            "txn_date": day and date.fromisoformat(day),
            "amount": amount and Decimal(amount),
        }
        | values
    )


def make_request(load_id: int, source_file: str, hours: float | None = None) -> dict:
    return {
        "load_id": load_id,
        "source_file": source_file,
        "requested_at": at(load_id if hours is None else hours),
    }


def make_parsed_rows(load_id: int, *rows: dict) -> list[dict]:
    """Assign the rows to one load request and number them in document order."""
    return [row | {"load_id": load_id, "seq": seq} for seq, row in enumerate(rows, 1)]


def make_queue(
    spark: SparkSession, requests: list[dict], parsed_rows: list[dict]
) -> LoadQueue:
    return LoadQueue(
        make_df(spark, LOAD_REQUESTS, requests),
        make_df(spark, PARSED_TXNS, parsed_rows),
    )


def populate_ledgers(warehouse: Warehouse, rows: list[dict]) -> None:
    for kind, table in LEDGERS.items():
        warehouse.store(
            table,
            make_df(
                warehouse.spark, table, [row for row in rows if row["kind"] == kind]
            ),
        )


def make_page_words(
    source_file: str, page_number: int, lines: dict[float, str]
) -> list[dict]:
    """Build a page's word rows. ``lines`` maps each top coordinate to ``text@x0`` tokens in text flow order."""
    positioned_words = [
        (top, *word.rsplit("@", 1))
        for top, line in lines.items()
        for word in line.split(" ")
    ]
    return [
        {
            "source_file": source_file,
            "page": page_number,
            "word_seq": seq,
            "text": text,
            "x0": float(x0),
            "top": float(top),
        }
        for seq, (top, text, x0) in enumerate(positioned_words, 1)
    ]


def make_word_dump(*pages: dict[float, str]) -> bytes:
    """Serialize a statement to JSON bytes. Each page uses the ``lines`` format of ``make_page_words``."""
    page_words = [
        [
            {column: word[column] for column in ("text", "x0", "top")}
            for word in make_page_words("", 1, lines)
        ]
        for lines in pages
    ]
    return json.dumps(
        {"pages": [{"words": words} for words in page_words]}, ensure_ascii=False
    ).encode()


def write_file(
    directory: Path, key: str, content: bytes, modified_at: datetime
) -> None:
    path = directory / key
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)
    mtime_ns = (
        (modified_at - datetime.fromtimestamp(0, UTC))
        // timedelta(microseconds=1)
        * 1000
    )
    os.utime(path, ns=(mtime_ns, mtime_ns))
