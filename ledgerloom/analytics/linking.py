"""Entity resolution: group accounts linked by payments and spelling variants of the same payee."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, min_by, struct

from ledgerloom.functions.labels import ENVELOPE_SEPARATOR, folded_name, split_names
from ledgerloom.operators.components import with_components, with_component_aggregates
from ledgerloom.operators.similarity import find_single_edit_edges
from ledgerloom.scratch import materialize


def group_linked_accounts(ledgers: DataFrame) -> DataFrame:
    """Group accounts linked by envelopes like 'A → B' into connected components, named by their minimum account."""
    routes = (
        ledgers.select("envelope")
        .distinct()
        .select(split_names("envelope", ENVELOPE_SEPARATOR).alias("accounts"))
    )
    edges = materialize(
        routes.selectExpr(
            "explode(accounts) AS account", "accounts[0] AS first_account"
        ),
        "routes",
    )
    accounts = with_components(edges.select("account").distinct(), "account", edges)
    return with_component_aggregates(
        accounts, group_name=F.min("account"), group_size=count("*")
    )


def group_payee_variants(ledgers: DataFrame, min_length: int = 8) -> DataFrame:
    """Cluster payee spelling variants and use the most frequent spelling as the canonical name.

    Spellings match if they differ only in case and punctuation. One further character edit is allowed when
    both have at least ``min_length`` alphanumeric characters; shorter names would give false positives.
    """
    payee = col("payee")
    payee_counts = (
        ledgers.filter(payee.isNotNull())
        .groupBy(payee)
        .agg(count("*").alias("row_count"))
    )
    payees = materialize(payee_counts.withColumn("form", folded_name(payee)), "payees")
    edges = find_single_edit_edges(
        payees.filter(length("form") >= min_length).select("form").distinct()
    )
    # A name with no letters or digits is its own key; the '#' prefix avoids collisions with normalised names.
    nodes = payees.selectExpr(
        "payee", "row_count", "if(form = '', '#' || payee, form) AS form"
    )
    return with_component_aggregates(
        with_components(nodes, "form", edges).drop("form"),
        canonical_payee=min_by(payee, struct(-col("row_count"), payee)),
        group_size=count("*"),
    )
