"""Suggest a category for an expense from its payee and description.

The model is a decision list (Yarowsky, 1994). Each feature (the ``clue`` column), such as a payee or a
word, maps to its most frequent label, and a row gets the label of its most reliable feature. The model is
a table with one row per feature, so training is an aggregation and prediction is a join, regardless of
the number of payees and categories.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    dayofmonth,
    explode,
    explode_outer,
    expr,
    lit,
    regexp_extract_all,
    transform,
    when,
)

from ledgerloom.functions.labels import folded_name, primary_category, trim_name
from ledgerloom.functions.text import normalise_letters, null_if_empty
from ledgerloom.operators.skew import lookup
from ledgerloom.operators.tagging import explode_tagged
from ledgerloom.schemas import LEDGER_KEY
from ledgerloom.scratch import materialize

# Every training row has this feature, so it maps to the most frequent label overall.
_FALLBACK_FEATURE = "any"


def with_label(expense: DataFrame) -> DataFrame:
    """Add the row's trimmed primary category as ``label``, or null if it has none."""
    return expense.withColumn("label", null_if_empty(trim_name(primary_category())))


def is_held_out() -> Column:
    """Check whether a row is in the holdout set used to measure accuracy: every fifth day of the month."""
    return dayofmonth("txn_date") % 5 == 0


def train_category_model(labelled: DataFrame) -> DataFrame:
    """Compute each feature's most frequent label and that label's share, smoothed to penalise rare features."""
    # Texts are highly repetitive, so aggregate first to avoid extracting features once per row.
    text_counts = (
        labelled.select("label", _text_fields())
        .groupBy("field", "text", "label")
        .agg(count("*").alias("rows"))
    )
    model = (
        text_counts.select(
            "label",
            "rows",
            explode(array_append(_extract_features(), _FALLBACK_FEATURE)).alias("clue"),
        )
        .groupBy("clue", "label")
        .agg(F.sum("rows").alias("seen"))
        .groupBy("clue")
        .agg(
            expr("min_by(label, struct(-seen, label)) AS suggestion"),
            expr("max(seen) / (sum(seen) + 1) AS reliability"),
        )
    )
    return materialize(model, "category_clues")


def predict_categories(model: DataFrame, rows: DataFrame) -> DataFrame:
    """Return each ledger row's ``predicted_category``, or the most frequent label if all its features are unseen."""
    fallback = model.filter(col("clue") == _FALLBACK_FEATURE).first()
    features = rows.select(*LEDGER_KEY, "label", _text_fields()).withColumn(
        "clue", explode_outer(_extract_features())
    )
    best_label = expr(
        "min_by(suggestion, struct(-reliability, suggestion)) FILTER (WHERE suggestion IS NOT NULL)"
    )
    prediction = coalesce(best_label, lit(fallback.suggestion if fallback else None))
    return (
        lookup(features, model, "clue")
        .groupBy(*LEDGER_KEY, "label")
        .agg(prediction.alias("predicted_category"))
    )


def suggest_categories(expense: DataFrame) -> DataFrame:
    """Train on the labelled rows outside the holdout set, and predict categories for all other rows."""
    rows = with_label(expense)
    is_training = col("label").isNotNull() & ~is_held_out()
    return predict_categories(
        train_category_model(rows.filter(is_training)), rows.filter(~is_training)
    )


def accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the ``held_out_rows`` count and their ``accuracy``, which is null if there are none."""
    return predictions.selectExpr(
        "count(label) AS held_out_rows",
        "avg(int(label = predicted_category)) AS accuracy",
    )


def _text_fields() -> Column:
    return explode_tagged(
        {field: col(field) for field in ("payee", "description")}, "field", "text"
    )


def _extract_features() -> Column:
    """Extract the word tokens of ``text`` and, for a payee, the full name in both raw and normalised form."""
    field, text = col("field"), col("text")
    words = array_distinct(
        regexp_extract_all(
            normalise_letters(coalesce(text, lit(""))), lit(r"\p{L}+"), 0
        )
    )
    payee = when(field == "payee", text)
    name_features = array(
        concat(lit("name:"), payee), concat(lit("spelling:"), folded_name(payee))
    )
    return concat(
        array_compact(name_features),
        transform(words, lambda word: concat_ws(":", field, word)),
    )
