"""Explicit schemas for all stored tables. The library never infers a schema from data."""

from dataclasses import dataclass

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

KINDS = ("expense", "income")
DIMENSIONS = ("payee", "category", "envelope")

LEDGER_KEY = ("txn_date", "category", "envelope", "amount")
# DataFrames that combine both ledgers use ``kind`` as the discriminator column.
ROW_KEY = ("kind", *LEDGER_KEY)
# ROW_KEY reversed for joins and windows. Spark sorts much faster when the first column has high cardinality.
MATCH_KEY = ROW_KEY[::-1]
# Identifies the source file that a ledger row belongs to.
OWNER_KEY = ("kind", "source_file")
VALUE_COLUMNS = ("payee", "description", "source_file", "loaded_at")

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()
AMOUNT = DecimalType(12, 2)
UNCHECKED_AMOUNT = DecimalType(18, 2)
TOTAL = DecimalType(22, 2)

AMOUNT_LIMIT = 10 ** (AMOUNT.precision - AMOUNT.scale)


@dataclass(frozen=True)
class Table:
    """A warehouse table definition: its layer, name, schema and key.

    A table with a ``date_column`` can be read and overwritten one calendar month at a time.
    """

    layer: str
    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    date_column: str | None = None

    @property
    def required(self) -> list[str]:
        """The names of the non-nullable columns."""
        return [field.name for field in self.schema if not field.nullable]


def columns(nullable: tuple[str, ...] = (), /, **types: DataType) -> StructType:
    """Build a schema in which only the columns listed in ``nullable`` may be null."""
    return StructType(
        [
            StructField(name, data_type, name in nullable)
            for name, data_type in types.items()
        ]
    )


_LABEL_FIELDS = {"payee": TEXT, "category": TEXT, "description": TEXT, "envelope": TEXT}
_PARSED_COLUMNS = ("txn_date", *_LABEL_FIELDS, "amount")
_LEDGER_KEY_FIELDS = {
    "txn_date": DATE,
    "category": TEXT,
    "envelope": TEXT,
    "amount": AMOUNT,
}
_ROW_KEY_FIELDS = {"kind": TEXT, **_LEDGER_KEY_FIELDS}
_DIMENSION_ID_FIELDS = {f"{dimension}_id": LONG for dimension in DIMENSIONS}
_FACT_FIELDS = {"txn_date": DATE, **_DIMENSION_ID_FIELDS, "amount": AMOUNT}
_PERIOD_TOTALS_SCHEMA = columns(
    mart=TEXT, period_start=DATE, amount=TOTAL, txn_count=LONG
)

FACT_COLUMNS = tuple(_FACT_FIELDS)

# Statement ingestion tables, upstream of the ledgers.
INBOX_OBJECTS = Table(
    "raw",
    "inbox_objects",
    columns(source_file=TEXT, last_modified=TIMESTAMP, content=BinaryType()),
    ("source_file",),
)
STATEMENT_FILES = Table(
    "raw",
    "statement_files",
    columns(source_file=TEXT, size_bytes=LONG, last_modified=TIMESTAMP),
    ("source_file",),
)
STATEMENT_WORDS = Table(
    "raw",
    "statement_words",
    columns(source_file=TEXT, page=INT, word_seq=INT, text=TEXT, x0=DOUBLE, top=DOUBLE),
    ("source_file", "page", "word_seq"),
)
TRANSACTIONS = Table(
    "raw",
    "transactions",
    columns(
        _PARSED_COLUMNS,
        source_file=TEXT,
        seq=LONG,
        kind=TEXT,
        txn_date=DATE,
        **_LABEL_FIELDS,
        amount=AMOUNT,
    ),
    ("source_file", "seq"),
)
LOAD_REQUESTS = Table(
    "raw",
    "load_requests",
    columns(load_id=LONG, source_file=TEXT, requested_at=TIMESTAMP),
    ("load_id",),
)
PARSED_TXNS = Table(
    "raw",
    "parsed_txns",
    columns(
        _PARSED_COLUMNS,
        load_id=LONG,
        seq=LONG,
        kind=TEXT,
        txn_date=DATE,
        **_LABEL_FIELDS,
        amount=UNCHECKED_AMOUNT,
    ),
)

# The ledgers, and the star schema built from them.
LEDGERS = {
    kind: Table(
        "raw",
        f"raw_{kind}",
        columns(
            ("payee", "description"),
            txn_date=DATE,
            **_LABEL_FIELDS,
            amount=AMOUNT,
            source_file=TEXT,
            loaded_at=TIMESTAMP,
        ),
        LEDGER_KEY,
        "txn_date",
    )
    for kind in KINDS
}
DIMENSION_TABLES = {
    name: Table(
        "stage",
        f"stage_{name}",
        columns((name,), **{f"{name}_id": LONG, name: TEXT}),
        (f"{name}_id",),
    )
    for name in DIMENSIONS
}
FACTS = {
    kind: Table(
        "stage",
        f"stage_{kind}",
        columns(tuple(_DIMENSION_ID_FIELDS), **_FACT_FIELDS),
        date_column="txn_date",
    )
    for kind in KINDS
}
STAR_TABLES = (*DIMENSION_TABLES.values(), *FACTS.values())
CHECKED_FACTS = Table(
    "stage",
    "checked_facts",
    columns(tuple(_DIMENSION_ID_FIELDS), kind=TEXT, **_FACT_FIELDS),
)
PERIOD_TOTALS = Table(
    "marts",
    "period_totals",
    _PERIOD_TOTALS_SCHEMA,
    ("mart", "period_start"),
    "period_start",
)

# Quarantine tables and job audit logs.
UNREADABLE_FILES = Table(
    "audit", "unreadable_files", columns(source_file=TEXT, reason=TEXT)
)
EXTRACTION_REJECTS = Table(
    "audit",
    "extraction_rejects",
    columns(
        ("date_text", "amount_text"),
        source_file=TEXT,
        seq=LONG,
        reason=TEXT,
        page=INT,
        kind=TEXT,
        date_text=TEXT,
        amount_text=TEXT,
        rows_blocked=LONG,
    ),
)
REJECTED_ROWS = Table(
    "audit",
    "rejected_rows",
    columns(
        ("load_id", "txn_date", "amount", "source_file"),
        load_id=LONG,
        seq=LONG,
        reason=TEXT,
        kind=TEXT,
        txn_date=DATE,
        amount=UNCHECKED_AMOUNT,
        source_file=TEXT,
    ),
)
LOAD_LOG = Table(
    "audit",
    "load_log",
    columns(
        ("load_id",),
        load_id=LONG,
        source_file=TEXT,
        requested_at=TIMESTAMP,
        kind=TEXT,
        accepted=BOOLEAN,
        rows_sent=LONG,
    ),
)
RETRACTIONS = Table(
    "audit", "retractions", columns(source_file=TEXT, kind=TEXT, rows_deleted=LONG)
)
ROW_HISTORY = Table(
    "audit",
    "row_history",
    columns(
        ("load_id", "payee", "description", "valid_to", "end_reason"),
        **_ROW_KEY_FIELDS,
        version_no=INT,
        load_id=LONG,
        source_file=TEXT,
        payee=TEXT,
        description=TEXT,
        valid_from=TIMESTAMP,
        valid_to=TIMESTAMP,
        end_reason=TEXT,
    ),
    (*ROW_KEY, "version_no"),
)
QUARANTINED_FACTS = Table(
    "audit",
    "quarantined_facts",
    columns(
        tuple(_DIMENSION_ID_FIELDS),
        kind=TEXT,
        **_FACT_FIELDS,
        bad_amount=BOOLEAN,
        bad_payee=BOOLEAN,
        bad_category=BOOLEAN,
        bad_envelope=BOOLEAN,
    ),
)
PERIOD_CHANGES = Table(
    "audit",
    "period_changes",
    columns(
        ("old_amount", "new_amount"),
        mart=TEXT,
        period_start=DATE,
        rows_added=LONG,
        rows_removed=LONG,
        old_amount=TOTAL,
        new_amount=TOTAL,
        new_count=LONG,
    ),
)
QUALITY_REPORT = Table(
    "audit",
    "quality_report",
    columns(
        model=TEXT, check_name=TEXT, column_name=TEXT, failures=LONG, passed=BOOLEAN
    ),
)
DAILY_VOLUMES = Table(
    "audit",
    "daily_volumes",
    columns(
        load_date=DATE,
        kind=TEXT,
        row_count=LONG,
        request_count=LONG,
        bad_rows=LONG,
        amount=TOTAL,
    ),
    ("load_date", "kind"),
)

# Model predictions and evaluation metrics.
CATEGORY_SUGGESTIONS = Table(
    "marts",
    "category_suggestions",
    columns(
        ("label", "predicted_category"),
        **_LEDGER_KEY_FIELDS,
        label=TEXT,
        predicted_category=TEXT,
    ),
    LEDGER_KEY,
)
SUGGESTION_ACCURACY = Table(
    "audit",
    "suggestion_accuracy",
    columns(("accuracy",), held_out_rows=LONG, accuracy=DOUBLE),
)
SPEND_FORECASTS = Table(
    "marts",
    "spend_forecasts",
    columns(
        category=TEXT,
        month_start=DATE,
        actual_amount=TOTAL,
        baseline=DOUBLE,
        forecast=DOUBLE,
    ),
    ("category", "month_start"),
)
FORECAST_ERRORS = Table(
    "audit",
    "forecast_errors",
    columns(
        ("forecast_error", "baseline_error"),
        forecasts=LONG,
        forecast_error=DOUBLE,
        baseline_error=DOUBLE,
    ),
)
ENVELOPE_SEGMENTS = Table(
    "marts",
    "envelope_segments",
    columns(envelope=TEXT, row_count=LONG, segment=INT),
    ("envelope",),
)
SEGMENT_PROFILES = Table(
    "audit",
    "segment_profiles",
    columns(
        ("category",), segment=INT, category=TEXT, envelopes=LONG, mean_share=DOUBLE
    ),
)

# Object store mirror: all fetched versions, an index of each object's current version, and a run log.
_OBJECT_FIELDS = {
    "source_file": TEXT,
    "size_bytes": LONG,
    "last_modified": TIMESTAMP,
    "content_sha256": TEXT,
}
MIRROR_CONTENTS = Table(
    "raw",
    "mirror_contents",
    columns(**_OBJECT_FIELDS, fetched_in_run=INT, content=BinaryType()),
)
MIRROR_INDEX = Table(
    "raw",
    "mirror_index",
    columns(**_OBJECT_FIELDS, fetched_in_run=INT, in_bucket=BOOLEAN),
    ("source_file",),
)
MIRROR_RUNS = Table(
    "audit",
    "mirror_runs",
    columns(run=INT, objects_listed=LONG, objects_fetched=LONG),
    ("run",),
)

# Append-only state that loads and streams persist between runs.
# The requests that wrote each ledger key, excluding any that arrived after a later request was applied.
KEY_HOLDERS = Table(
    "state",
    "key_holders",
    columns(("load_id",), **_ROW_KEY_FIELDS, requested_at=TIMESTAMP, load_id=LONG),
    (),
    "txn_date",
)
# Each occurrence of a member name that was among the earliest in its ledger on arrival.
EARLY_SIGHTINGS = Table(
    "state",
    "early_sightings",
    columns(dimension=TEXT, member_name=TEXT, kind=TEXT, loaded_at=TIMESTAMP),
)
# Snapshots of each request's counts. Counts increase monotonically, so the maximum is the latest.
REQUEST_VOLUMES = Table(
    "state",
    "request_volumes",
    columns(
        load_id=LONG,
        kind=TEXT,
        load_date=DATE,
        row_count=LONG,
        bad_rows=LONG,
        amount=TOTAL,
    ),
)

# Registry of all declared tables, keyed by name.
TABLES = {
    table.name: table
    for table in (*globals().values(), *LEDGERS.values(), *STAR_TABLES)
    if isinstance(table, Table)
}
