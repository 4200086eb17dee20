"""Evaluate the models on held-out data."""

import math
import re
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import explode, lit, pmod, sequence, xxhash64

from ledgerloom.extraction.lines import LINE_KEY, PAGE_KEY, line_key
from ledgerloom.learning.categories import accuracy, suggest_categories
from ledgerloom.learning.forecast import forecast_errors, forecast_spending
from ledgerloom.learning.layouts import recover_transactions
from ledgerloom.learning.seasonal import forecast_series
from ledgerloom.learning.segments import segment_accounts
from ledgerloom.operators.merging import keep_last
from ledgerloom.plans import models
from ledgerloom.queries import reports, statements
from ledgerloom.schemas import (
    FORECAST_ERRORS,
    LEDGER_KEY,
    LEDGERS,
    SEGMENT_PROFILES,
    STATEMENT_WORDS,
    SUGGESTION_ACCURACY,
)
from ledgerloom.sources.dataset import Dataset
from tests.building import HEADER, entry, make_df, make_page_words
from tests.comparing import assert_same_rows, to_multiset, run_sql
from tests.plans import written_plans

EXPENSE = LEDGERS["expense"]
CUTOFF = date(2024, 4, 1)


def read_expenses(data_dir):
    return run_sql(
        data_dir, "SELECT * FROM ledger_rows WHERE kind = 'expense'"
    ).to_pylist()


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_category_model_outperforms_payee_baseline(spark, data_root, size):
    rows = [
        row | {"label": row["first_category"].strip(" ") or None}
        for row in read_expenses(data_root / size)
    ]
    training = [row for row in rows if row["label"] and row["txn_date"].day % 5]
    held_out = [row for row in rows if row["label"] and not row["txn_date"].day % 5]
    label_counts = Counter(row["label"] for row in training)
    by_payee = defaultdict(Counter)
    for row in training:
        by_payee[row["payee"]][row["label"]] += 1
    by_payee[None] = label_counts
    top_labels = {
        payee: min(counts, key=lambda label: (-counts[label], label))
        for payee, counts in by_payee.items()
    }
    baseline = np.mean(
        [
            top_labels.get(row["payee"], top_labels[None]) == row["label"]
            for row in held_out
        ]
    )

    predictions_df = reports.predict_category(spark, str(data_root / size))
    assert_same_rows(
        predictions_df.select(*LEDGER_KEY, "label"),
        held_out + [row for row in rows if not row["label"]],
    )
    assert {
        row.predicted_category for row in predictions_df.collect()
    } <= label_counts.keys()
    assert accuracy(predictions_df).first().accuracy > baseline + 0.05


def test_category_model_excludes_holdout_and_falls_back_to_majority_class(spark):
    training = [
        entry(1, payee="Рынок"),
        entry(2, payee="Рынок"),
        entry(3, category=" Авто, Еда", payee="АЗС Ёж"),
    ]
    scoring_rows = [
        entry(4, "2024-01-05", category="Тайна", payee="Новый"),
        entry(5, "2024-01-10", category="Тайна", payee="Новый"),
        entry(6, category=" "),
        entry(7, category="", payee="азс другая"),
    ]
    predictions_df = suggest_categories(
        make_df(spark, EXPENSE, training + scoring_rows)
    )
    assert {row.amount: row.predicted_category for row in predictions_df.collect()} == {
        4: "Еда",
        5: "Еда",
        6: "Еда",
        7: "Авто",
    }
    assert to_multiset(
        suggest_categories(make_df(spark, EXPENSE, scoring_rows)),
        ["predicted_category"],
    ) == {(None,): 4}


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_forecast_outperforms_yearly_mean_baseline(spark, data_root, size):
    forecasts_df = reports.forecast_category_spend(spark, str(data_root / size))
    assert_same_rows(
        forecasts_df.drop("forecast"),
        run_sql(data_root / size, "SELECT * FROM forecast_baselines"),
    )
    assert all(0 <= row.forecast < math.inf for row in forecasts_df.collect())
    errors = forecast_errors(forecasts_df).first()
    assert errors.forecast_error < errors.baseline_error


def test_forecast_captures_seasonality_and_ignores_outliers_and_future_data(spark):
    def get_seasonal_amount(month):
        return int(1000 + 500 * math.sin(math.pi * month / 6))

    months = [
        (year, month)
        for year in (2022, 2023, 2024)
        for month in range(1, 13)
        if date(year, month, 1) < CUTOFF
    ]
    history = [entry(10**6, "2023-05-02"), entry(7, "1900-01-01")]
    for category, amount_fn in {
        "Еда": get_seasonal_amount,
        "Ноль": lambda _: "0",
        "Возвраты": lambda _: -5,
    }.items():
        history += [
            entry(amount_fn(month), f"{year}-{month:02d}-01", category=category)
            for year, month in months
        ]
    history += [
        entry(5, f"{year}-{month:02d}-01", category="Молодая")
        for year, month in months[-11:]
    ]

    def compute_forecasts(rows):
        forecasts = forecast_spending(make_df(spark, EXPENSE, rows), CUTOFF).collect()
        return {
            (row.category, row.month_start.month): row.forecast for row in forecasts
        }

    expected = {
        (name, month): get_seasonal_amount(month) * (name == "Еда")
        for name in ("Еда", "Ноль", "Возвраты")
        for month in (4, 5, 6)
    }
    assert compute_forecasts(history) == pytest.approx(expected, rel=0.02)
    assert compute_forecasts(history) == compute_forecasts(
        [
            *history,
            entry(10**6, "2024-04-01"),
            entry(5, "2024-04-01", category="Молодая"),
        ]
    )


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_segmentation_converges_to_compact_clusters(spark, data_root, size):
    rows = read_expenses(data_root / size)
    categories = [
        name
        for name, count in Counter(row["first_category"] for row in rows).items()
        if 100 * count >= len(rows)
    ]
    counts = defaultdict(Counter)
    for row in rows:
        counts[row["envelope"]][
            row["first_category"] if row["first_category"] in categories else None
        ] += 1

    assignments = reports.segment_envelopes(spark, str(data_root / size)).collect()
    assert {row.envelope: row.row_count for row in assignments} == {
        name: category_counts.total()
        for name, category_counts in counts.items()
        if category_counts.total() >= 30
    }
    profiles = np.array(
        [
            [counts[row.envelope][name] / row.row_count for name in (*categories, None)]
            for row in assignments
        ]
    )
    segments = np.array([row.segment for row in assignments])
    assert set(segments) == set(range(6))
    distances = np.array(
        [
            ((profiles - profiles[segments == segment].mean(0)) ** 2).sum(1)
            for segment in range(6)
        ]
    )
    assert (
        np.choose(segments, distances).sum()
        <= 0.7 * ((profiles - profiles.mean(0)) ** 2).sum()
    )
    assert np.mean(distances.argmin(0) == segments) >= 0.99


@pytest.mark.parametrize(
    ("envelopes", "profiles"), [(0, 1), (1, 1), (8, 1), (60, 4), (120, 120)]
)
def test_segments_are_populated_with_few_distinct_profiles(spark, envelopes, profiles):
    amount_envelope_pairs = enumerate([*range(envelopes)] * 30, 1)
    rows = [
        entry(amount, envelope=str(envelope), category=str(envelope % profiles))
        for amount, envelope in amount_envelope_pairs
    ]
    assignments = segment_accounts(
        make_df(spark, EXPENSE, [*rows, entry(envelope="rarely used")])
    ).envelopes.collect()
    assert sorted(int(row.envelope) for row in assignments) == list(range(envelopes))
    profiles_by_segment = {(row.segment, str(row.profile)) for row in assignments}
    assert (
        sorted(segment for segment, _ in profiles_by_segment) == [*range(6)][:envelopes]
    )


def test_history_before_a_long_gap_changes_the_forecast():
    months = np.array([*range(-30, -16), -1])
    low, high = (
        forecast_series(months, np.array([amount] * 14 + [500.0]), 3)
        for amount in (100, 10**6)
    )
    assert np.all(high > 10 * low)


def test_each_model_stores_evaluation_metrics(spark, sample_dir):
    warehouse = Dataset(spark, sample_dir).trial_warehouse(EXPENSE)
    is_correct = [
        row.label == row.predicted_category
        for row in models.store_suggestions(warehouse).collect()
        if row.label
    ]
    assert warehouse.read(SUGGESTION_ACCURACY).first() == pytest.approx(
        (len(is_correct), np.mean(is_correct))
    )

    forecasts = models.store_forecasts(warehouse, CUTOFF).collect()
    errors = sum(
        abs(np.array([row.forecast, row.baseline]) - float(row.actual_amount))
        for row in forecasts
    )
    assert warehouse.read(FORECAST_ERRORS).first() == pytest.approx(
        (len(forecasts), *errors)
    )

    segment_sizes = to_multiset(models.store_segments(warehouse), ["segment"])
    shares_df = (
        warehouse.read(SEGMENT_PROFILES)
        .groupBy("segment", "envelopes")
        .sum("mean_share")
    )
    assert to_multiset(shares_df) == {
        (segment, size, 1): 1 for (segment,), size in segment_sizes.items()
    }


def test_recovers_rows_from_headerless_pages(spark, sample_dir):
    words_df = (
        Dataset(spark, sample_dir)
        .read(STATEMENT_WORDS)
        .withColumn("line_key", line_key())
    )
    headers_df = (
        statements.statement_markers(spark, sample_dir)
        .filter("marker = 'header'")
        .withColumn("line_key", line_key())
    )
    removed_df = headers_df.filter(pmod(xxhash64(*PAGE_KEY), lit(3)) == 0)
    pages = set(to_multiset(removed_df, list(PAGE_KEY)))
    recovered_df = recover_transactions(
        words_df.join(removed_df, list(LINE_KEY), "left_anti").drop("line_key")
    ).drop("word_seq")

    def filter_to_headerless_pages(rows):
        return Counter(
            {
                row: count
                for row, count in to_multiset(rows, recovered_df.columns).items()
                if row[:2] in pages
            }
        )

    expected_sql = "SELECT * FROM typed_rows WHERE kind != 'skip'"
    actual = filter_to_headerless_pages(recovered_df.filter("kind IS NOT NULL"))
    expected = filter_to_headerless_pages(run_sql(sample_dir, expected_sql))
    true_positives = (actual & expected).total()
    assert expected.total() > 1000
    assert (
        true_positives / expected.total() > 0.95
        and true_positives / actual.total() > 0.9
    )


def test_recovery_matches_shifted_template_and_skips_cover_page(spark):
    row = "01.03.2024@{} Лавка@{} Еда@{} Карта@{} 7@{}"
    words = [
        *make_page_words(
            "taught",
            1,
            {40: "Доход@40", 70: HEADER, 100: row.format(40, 110, 220, 440, 550)},
        ),
        *make_page_words(
            "taught",
            3,
            {
                40: row.format(40, 110, 220, 440, 550),
                80: "Переводы@40",
                120: row.format(40, 110, 220, 440, 550),
            },
        ),
        *make_page_words(
            "taught", 2, {40: row.format(40, 110, 220, 440, 550) + " Перевод@330"}
        ),
        *make_page_words(
            "shifted", 1, {40: "Период@50 01.03.2024@81 –@127 31.03.2024@136"}
        ),
        *make_page_words(
            "shifted",
            2,
            {30: "Дата@50", 31: "Сумма@550", 45: row.format(50, 120, 230, 450, 560)},
        ),
    ]
    recovered_df = recover_transactions(make_df(spark, STATEMENT_WORDS, words))
    base_row = entry(7, "2024-03-01", payee="Лавка")
    expected = [("taught", 3, 1, "income"), ("shifted", 2, 3, None)]
    assert_same_rows(
        recovered_df,
        [base_row | dict(zip(recovered_df.columns, location)) for location in expected],
    )


@pytest.mark.parametrize("unrelated", [10, 10_000])
def test_recovers_rare_layout_including_invalid_rows_at_any_archive_size(
    spark, unrelated
):
    lines = {
        40: "01.03.2024@40 Карта@95 Лавка@301 7@550",
        90: "31.02.2024@40 Карта@95 Лавка@301 ?@550",
    }
    words = [
        *make_page_words(
            "teacher", 1, {70: "Дата@40 Наличность@95 Контрагент@301 Сумма@540"}
        ),
        *make_page_words("pupil", 1, lines),
    ]
    unrelated_df = make_df(spark, STATEMENT_WORDS, make_page_words("", 1, {70: HEADER}))
    unrelated_df = unrelated_df.withColumn(
        "source_file", explode(sequence(lit(1), lit(unrelated)).cast("array<string>"))
    )
    recovered_df = recover_transactions(
        make_df(spark, STATEMENT_WORDS, words).union(unrelated_df)
    )
    assert to_multiset(
        recovered_df, ["source_file", "txn_date", "envelope", "payee", "amount"]
    ) == {
        ("pupil", date(2024, 3, 1), "Карта", "Лавка", 7): 1,
        ("pupil", None, "Карта", "Лавка", None): 1,
    }


def test_scores_all_similar_templates_without_row_explosion(spark, monkeypatch):
    words = make_page_words(
        "pupil", 1, {40: "01.03.2024@40 Лавка@110 Еда@220 Хлеб@330 Карта@440 7@777"}
    )
    for amount_x0 in range(500, 800):
        columns = (
            "Категория@110 Контрагент@220"
            if amount_x0 == 777
            else "Контрагент@110 Категория@220"
        )
        words += make_page_words(
            str(amount_x0),
            1,
            {70: f"Дата@40 {columns} Описание@330 Наличность@440 Сумма@{amount_x0}"},
        )
    row_counts = []
    monkeypatch.setattr(
        "ledgerloom.learning.layouts.keep_last",
        lambda df, *args: row_counts.append(df.count()) or keep_last(df, *args),
    )
    with written_plans() as plans:
        recovered_df = recover_transactions(make_df(spark, STATEMENT_WORDS, words))
    assert not re.search(r"BroadcastHashJoin \[pair.* Inner", "".join(plans))
    assert to_multiset(recovered_df, ["category", "payee", "amount"]) == {
        ("Лавка", "Еда", 7): 1
    }
    assert row_counts == [1]
