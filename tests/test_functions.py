from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from ledgerloom.extraction.lines import line_key
from ledgerloom.functions import amounts, dates, labels, text

# The malformed strings below are synthetic test data.
TEXT_CASES = {
    text.clean_text: {
        "Таĸси  ,  метро": "Такси, метро",
        "Кофе- Хаус": "Кофе-Хаус",
        "A - B": "A -B",
        "\u00a0Ёж\t\u202fи\nуж ": "Ёж и уж",
        " ": "",
        None: "",
    },
    text.normalise_token: {
        "\u00a0ĸАТЕГОРИЯ\t": "категория",
        "Счёт": "счет",
        "а б": "а б",
        None: "",
    },
    amounts.parse_amount: {
        "-1 234,50 ₽": Decimal("1234.50"),
        "100 ₽ 200 ₽": Decimal(100),
        "1.234,56 ₽": None,
        "1.234,56 ₽ 7 ₽": Decimal(7),
        "10 $ 900,00 ₽": Decimal(10900),
        "1,234": Decimal("1.23"),
        "1,005": Decimal("1.01"),
        ",5": Decimal("0.50"),
        "100 руб.": Decimal(100),
        "100,50 руб.": None,
        "9 999 999 999,994": Decimal("9999999999.99"),
        "9 999 999 999,995": None,
        "9" * 60 + " ₽ 5": None,
        "0" * 60 + "1," + "4" * 60: Decimal("1.44"),
        ". ₽": None,
        "": None,
        None: None,
    },
    dates.parse_date: {
        "29.02.2024": date(2024, 2, 29),
        "10.10.1582": date(1582, 10, 10),
        "29.02.1500": None,
        "31.02.2024": None,
        "01.01.0000": None,
        "01.02.2024 12:30": None,
        "2024-02-01": None,
        None: None,
    },
    dates.is_date: {
        "99.99.9999": True,
        "1.2.2024": False,
        "01.02.2024\n": False,
        "٠١.٠٢.٢٠٢٤": False,
        None: False,
    },
    labels.primary_category: {
        "a, b, c": "a",
        "a,b": "a,b",
        " a , b": " a ",
        ", b": "",
        "": "",
    },
    labels.trim_name: {"  a b ": "a b", "\ta\u00a0": "\ta\u00a0"},
    labels.is_single_name: {"a": True, "": True, "a,b": False, None: False},
    labels.is_capitalised: {
        "Еда": True,
        "Zoo": True,
        "Ёлка": False,
        " Еда": False,
        "еда\nЕда": False,
        "": False,
    },
    labels.folded_name: {"🛒 Ёжиĸ-Shop №1": "ежикshop1", "!!!": ""},
    labels.owner_folder: {"a/b/c": "a", "loose": "", "/rooted": ""},
}


def evaluate(spark, function, values, data_type="string"):
    df = spark.createDataFrame(
        [(value,) for value in values], f"value {data_type}"
    ).coalesce(1)
    return dict(
        zip(values, df.select(function(col("value"))).toArrow().column(0).to_pylist())
    )


@pytest.mark.parametrize("function", TEXT_CASES, ids=lambda function: function.__name__)
def test_text_function(spark, function):
    assert evaluate(spark, function, TEXT_CASES[function]) == TEXT_CASES[function]


def test_only_whole_tokens_are_recognised(spark):
    expected = {
        "ПЁРЕВОД\u00a0": "перевод",
        "аĸтива": "актива",
        "Перевод,": None,
        "переводчик": None,
        "a+b": "a+b",
    }
    assert (
        evaluate(
            spark,
            lambda value: text.match_token(value, ["перевод", "актива", "a+b"]),
            expected,
        )
        == expected
    )


def test_line_key_rounds_half_to_even(spark):
    expected = {100.5: 100, 101.5: 102, 100.51: 101, -0.4: 0, -1.5: -2}
    assert evaluate(spark, line_key, expected, "double") == expected


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kamchatka", "America/Los_Angeles"])
def test_timestamps_use_utc_regardless_of_session_time_zone(spark, configure, zone):
    configure({"spark.sql.session.timeZone": zone})
    timestamps = [
        datetime(2024, 3, 10, 2, 30, tzinfo=UTC),
        datetime(2024, 2, 29, 23, 59, 59, 120000, tzinfo=UTC),
    ]
    assert evaluate(spark, dates.iso_timestamp, timestamps, "timestamp") == {
        ts: ts.isoformat() for ts in timestamps
    }
    assert evaluate(spark, dates.utc_date, timestamps, "timestamp") == {
        ts: ts.date() for ts in timestamps
    }
