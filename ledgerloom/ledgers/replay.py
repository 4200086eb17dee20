"""Compute the effect of an entire load queue on the ledgers without applying requests sequentially.

An accepted request deletes the rows owned by its file and then upserts its own rows. Each ledger key
therefore sees a sequence of upserts (*claims*), one per request containing the key. A claim is valid until
the next claim or until its file is reloaded, whichever comes first. Each claim's step in the queue and its
file's next reload are thus enough to determine the final state of all keys at once.

A late-arriving request does not require replaying earlier runs. Only the latest applied request for each
file and each key is needed.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    expr,
    lag,
    last,
    lead,
    least,
    lit,
    pmod,
    struct,
    when,
)

from ledgerloom.ledgers.queue import (
    REQUEST_ORDER,
    LoadQueue,
    replicate_per_kind,
    is_invalid,
)
from ledgerloom.operators.merging import keep_last
from ledgerloom.operators.ordering import (
    next_value,
    row_number,
    with_monotonic_id,
    with_window_columns,
)
from ledgerloom.operators.skew import lookup
from ledgerloom.schemas import MATCH_KEY, OWNER_KEY, ROW_HISTORY, ROW_KEY, VALUE_COLUMNS
from ledgerloom.scratch import materialize

# Maximum number of requests a single task processes for one key (claims) or one file (reloads).
REQUESTS_PER_CHUNK = 100_000

_REQUEST_SORT_KEY = "struct(requested_at, load_id)"
_MAX_STEP = 2**63 - 1
# Number of hash buckets used to count claims and detect hot keys that could overload a task.
_KEY_BUCKETS = 1 << 14


@dataclass(frozen=True)
class LoadHistory:
    """State from earlier runs: ``applied`` requests, accepted ``loads`` and the latest request per key (``holders``)."""

    applied: DataFrame
    loads: DataFrame
    holders: DataFrame


@dataclass(frozen=True)
class LoadPlan:
    """A validated and ordered load queue.

    ``verdicts`` has one row per request and ledger, with its ``step`` in the queue, whether it is ``accepted``,
    and whether it is superseded (``outdone``) by a later, already applied request for its file. ``claims`` has
    one row per accepted request and key, with the request's ``step``, the step and time of the next accepted
    request for the same file (``reload``), and whether a later applied claim on the key supersedes it (``outdone``).
    """

    verdicts: DataFrame
    claims: DataFrame

    def with_reload(self, ledgers: DataFrame) -> DataFrame:
        """Add a ``reload`` column with the first accepted, non-superseded request for each stored row's file."""
        requests_by_file = self.verdicts.filter("accepted AND NOT outdone").groupBy(
            *OWNER_KEY
        )
        reload = struct(
            F.min("step").alias("step"), F.min("requested_at").alias("requested_at")
        )
        return lookup(ledgers, requests_by_file.agg(reload.alias("reload")), OWNER_KEY)


def validate_requests(queue: LoadQueue, applied: DataFrame | None = None) -> DataFrame:
    """Return one row per request and ledger, marked ``accepted`` if it has no invalid rows for that ledger.

    Any (load_id, kind) pairs in ``applied`` are excluded.
    """
    join_keys = [queue.link, "kind"]
    pending = replicate_per_kind(queue.requests)
    if applied is not None:
        pending = pending.join(applied.select(*join_keys), join_keys, "left_anti")
    rejected = (
        queue.ledger_rows()
        .filter(is_invalid())
        .select(*join_keys, lit(False).alias("accepted"))
        .distinct()
    )
    return pending.join(rejected, join_keys, "left").fillna(True, ["accepted"])


def plan_loads(queue: LoadQueue, history: LoadHistory | None = None) -> LoadPlan:
    """Validate and order the queued requests, skipping those already applied according to ``history``."""
    validated = _with_superseded_flag(
        validate_requests(queue, history and history.applied),
        history and history.loads,
        OWNER_KEY,
    )
    ordered_requests = with_monotonic_id(validated, [*REQUEST_ORDER, "kind"], "step")
    accepted = with_window_columns(
        ordered_requests.filter("accepted"),
        OWNER_KEY,
        ["step"],
        _chunk(),
        reload=next_value(_step_and_time()),
    )
    applied_reload = expr(
        f"if(outdone, struct({_MAX_STEP} AS step, requested_at), NULL)"
    )
    accepted = accepted.withColumn("reload", coalesce("reload", applied_reload)).drop(
        "accepted", "outdone"
    )
    accepted = materialize(accepted, "accepted")
    pending = lookup(queue.sound_rows(), accepted, [queue.link, "kind"], "inner")
    claims = materialize(
        keep_last(pending, [*MATCH_KEY, queue.link], ["seq"]).drop("seq"), "claims"
    )
    if (
        history is None
        or (later_holders := _filter_later_holders(history.holders, accepted)).isEmpty()
    ):
        return LoadPlan(
            ordered_requests, _with_superseded_flag(claims, None, MATCH_KEY)
        )
    return LoadPlan(
        ordered_requests,
        materialize(
            _with_superseded_flag(claims, later_holders, MATCH_KEY), "contested_claims"
        ),
    )


def compute_row_transitions(plan: LoadPlan, ledgers: DataFrame) -> DataFrame:
    """Return each stored or claimed key's values before (``old``) and after (``new``) the loads, or null if absent.

    A single shuffle co-locates each key's claims and stored row. It range-partitions by the key, which starts
    with kind and date, so the result can be written by month without another shuffle.
    """
    runs = _preaggregate_claims(plan.claims.filter("NOT outdone"))
    combined = runs.unionByName(
        plan.with_reload(ledgers).withColumn("is_stored", lit(True)),
        allowMissingColumns=True,
    )
    claim = expr("if(is_stored, NULL, struct(payee, description, source_file, reload))")
    combined = combined.repartitionByRange(*ROW_KEY).withColumn("incoming", claim)
    merged = _accumulate_runs(
        combined, list(MATCH_KEY), incoming=last("incoming", ignorenulls=True)
    )

    stored_row = f"struct({', '.join(VALUE_COLUMNS)})"
    # The first claim inherits the stored row's load time, unless a reload has already deleted that row.
    inherited_time = "if(reload.step <= step, NULL, loaded_at)"
    upserted_row = f"""struct(incoming.payee, incoming.description, incoming.source_file,
        coalesce(reborn_at, {inherited_time}, requested_at) AS loaded_at)"""
    return merged.filter("is_stored OR is_last").selectExpr(
        *ROW_KEY,
        f"CASE WHEN is_stored THEN {stored_row} END AS old",
        f"""CASE WHEN incoming IS NULL AND reload IS NULL THEN {stored_row}
                 WHEN incoming IS NOT NULL AND incoming.reload IS NULL THEN {upserted_row} END AS new""",
    )


def apply_transitions(transitions: DataFrame) -> DataFrame:
    """Return the final ledger rows from the output of ``compute_row_transitions``."""
    return transitions.filter("new IS NOT NULL").select(*ROW_KEY, "new.*")


def compute_net_changes(plan: LoadPlan, ledgers: DataFrame) -> DataFrame:
    """Return the plan's net inserts, updates and deletes, ignoring changes that only affect the load time."""
    compare_columns = ("payee", "description", "source_file")
    return (
        compute_row_transitions(plan, ledgers)
        .filter(
            " OR ".join(
                f"old.{name} IS DISTINCT FROM new.{name}" for name in compare_columns
            )
        )
        .selectExpr(
            *ROW_KEY,
            "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END AS change_type",
            *(
                f"{side}.{name} AS {side}_{name}"
                for name in compare_columns
                for side in ("old", "new")
            ),
        )
    )


def build_row_history(plan: LoadPlan, ledgers: DataFrame) -> DataFrame:
    """Return every row version, starting from the stored rows, with its validity interval and end reason."""
    stored = (
        plan.with_reload(ledgers)
        .withColumnRenamed("loaded_at", "requested_at")
        .withColumn("step", lit(-1))
    )
    versions = plan.claims.unionByName(stored, allowMissingColumns=True)
    window_columns = {"version_no": row_number(), "heir": next_value(_step_and_time())}
    ordered = with_window_columns(
        versions, MATCH_KEY, ["step"], _chunk(), **window_columns
    )
    end_event = least("heir", "reload")
    return ordered.withColumns(
        {
            "version_no": col("version_no").cast("int"),
            "valid_from": col("requested_at"),
            "valid_to": end_event["requested_at"],
            "end_reason": when(end_event["step"] == col("heir.step"), "replaced").when(
                end_event.isNotNull(), "deleted"
            ),
        }
    ).select(*ROW_HISTORY.schema.names)


def find_lost_rows(plan: LoadPlan, ledgers: DataFrame) -> DataFrame:
    """Return rows that one statement still contains but another statement overwrote and later deleted."""
    columns = ["source_file", *ROW_KEY, "payee", "description"]
    current_rows = [
        rows.filter("reload IS NULL").select(*columns)
        for rows in (plan.claims, plan.with_reload(ledgers))
    ]
    deleted_keys = (
        plan.claims.groupBy(*ROW_KEY)
        .agg(expr("max_by(reload IS NOT NULL, step) AS gone"))
        .filter("gone")
    )
    lost_rows = lookup(
        DataFrame.union(*current_rows),
        materialize(deleted_keys, "dropped_keys"),
        MATCH_KEY,
        "left_semi",
    )
    return lost_rows.select(*columns)


def _filter_later_holders(holders: DataFrame, accepted: DataFrame) -> DataFrame:
    """Keep the holders newer than their ledger's earliest pending request, since only they can supersede a claim."""
    earliest = accepted.groupBy("kind").agg(
        expr(f"min({_REQUEST_SORT_KEY}) AS earliest")
    )
    return (
        holders.join(broadcast(earliest), "kind")
        .filter(f"{_REQUEST_SORT_KEY} > earliest")
        .drop("earliest")
    )


def _with_superseded_flag(
    rows: DataFrame, applied: DataFrame | None, keys: Sequence[str]
) -> DataFrame:
    """Add an ``outdone`` flag that is true when ``applied`` has a later request with the same keys."""
    if applied is None:
        return rows.withColumn("outdone", lit(False))
    conflicts = lookup(applied, rows.select(*keys).distinct(), keys, "left_semi")
    conflicts = conflicts.groupBy(*keys).agg(expr(f"max({_REQUEST_SORT_KEY}) AS rival"))
    return (
        lookup(rows, conflicts, keys)
        .withColumn("outdone", expr(f"coalesce(rival > {_REQUEST_SORT_KEY}, false)"))
        .drop("rival")
    )


def _chunk() -> Column:
    return expr(f"step div {REQUESTS_PER_CHUNK}")


def _step_and_time() -> Column:
    return struct("step", "requested_at")


def _preaggregate_claims(claims: DataFrame) -> DataFrame:
    """Convert each claim to a single-claim run, pre-aggregating the runs of hot keys by chunk."""
    columns = ("payee", "description", "source_file", "requested_at", "step", "reload")
    runs = claims.select(
        *ROW_KEY, *columns, lit(None).cast("timestamp").alias("reborn_at")
    )
    bucket = pmod(F.hash(*ROW_KEY), _KEY_BUCKETS)
    hot_buckets = [
        row[0]
        for row in claims.groupBy(bucket)
        .count()
        .filter(col("count") > REQUESTS_PER_CHUNK)
        .collect()
    ]
    if not hot_buckets:
        return runs
    merged = _accumulate_runs(
        runs.filter(bucket.isin(hot_buckets)), [*MATCH_KEY, _chunk()]
    ).filter("is_last")
    return runs.filter(~bucket.isin(hot_buckets)).unionByName(merged.drop("is_last"))


def _accumulate_runs(
    runs: DataFrame, partition_by: list[str | Column], **aggregates: Column
) -> DataFrame:
    """Cumulatively merge runs of claims within each window partition and flag the last row. Null steps sort last.

    A run carries the values and ``reload`` of its last claim, the ``step`` and ``requested_at`` of its
    first, and the time the row was last reinserted within the run (``reborn_at``). The merge is
    associative, so hot keys can be pre-aggregated by chunk.
    """
    ordered_window = Window.partitionBy(*partition_by).orderBy(asc_nulls_last("step"))
    cumulative_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_reinsert = lag("reload").over(ordered_window)["step"] <= col("step")
    aggregates |= {
        "reborn_at": F.max("reborn_at"),
        "requested_at": F.min("requested_at"),
        "step": F.min("step"),
    }
    return runs.withColumns(
        {
            "reborn_at": coalesce("reborn_at", when(is_reinsert, col("requested_at"))),
            "is_last": lead("kind").over(ordered_window).isNull(),
        }
    ).withColumns(
        {
            name: aggregate.over(cumulative_window)
            for name, aggregate in aggregates.items()
        }
    )
