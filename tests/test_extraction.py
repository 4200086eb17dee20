from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import rand

from ledgerloom.extraction import blocks
from ledgerloom.extraction.cells import extract_row_texts
from ledgerloom.extraction.layout import DEFAULT_LAYOUT
from ledgerloom.extraction.transactions import transactions_from_words
from ledgerloom.queries import statements
from ledgerloom.schemas import STATEMENT_WORDS
from ledgerloom.sources.dataset import Dataset
from tests.awkward import random_tables, write_dataset
from tests.building import HEADER, make_df, make_page_words
from tests.comparing import assert_matches_sql, records

# All statements in this module, including their typos, are synthetic test data.
STATEMENT = [
    {
        40: "Расход@40",
        70: HEADER,
        100: "01.03.2024@40 Кофе-@110 Еда,@220 обед@330 Карта@440 -1@500 234,50@512 ₽@550",
        110: "Хаус@110 Еда,@220 Дом@250 Вклад@440",
        115: "tie@330",
        130: "02.03.2024@40 Таĸси@220 Карта@440 300@510 ₽@550",
        140: "Карта@440",
        150: "edge@330",
        151: "far@330",
        200: "Доход@40",
    },
    {
        70: HEADER,
        100: "03.03.2024@40 Еда@220 50@510 ₽@550",
        130: "04.03.2024@40 Перевод@330 60@510",
        160: "05.03.2024@40 Еда@220 70@510",
        200: "Доход@40",
        230: HEADER,
        260: "06.03.2024@40 Зарплата@220 90@500 000@515 ₽@550",
        275: "Итого@40 90@500 000@515",
        320: "Переводы@40",
        350: HEADER,
        380: "07.03.2024@40 10@510",
    },
    {100: "08.03.2024@40 5@510"},
]

TITLE_AND_HEADER = {40: "Расход@40", 70: HEADER}
DAY = "01.03.2024"
# Each case pairs one page with the expected cell texts per row; the date defaults to DAY.
PAGE_CASES = {
    "header before any title": ({70: HEADER, 100: f"{DAY}@40"}, []),
    "title above the page": ({-1: "Расход@40", 70: HEADER, 100: f"{DAY}@40"}, []),
    "title between headers above the page": (
        {-40: HEADER, -20: "Расход@40", 70: HEADER, 100: f"{DAY}@40"},
        [{}],
    ),
    "header split over two lines": (
        {40: "Расход@40", 70.5: "Дата@40", 70.6: "Сумма@540", 100: f"{DAY}@40"},
        [],
    ),
    "word exactly six below the header": (
        TITLE_AND_HEADER | {76: "no@110", 76.25: "yes@110", 90: f"{DAY}@40"},
        [{"payee": "yes"}],
    ),
    "total level with the header": (
        {40: "Расход@40", 70: f"Итого@600 {HEADER}", 100: f"{DAY}@40"},
        [{}],
    ),
    "row level with a total": (TITLE_AND_HEADER | {100: f"{DAY}@40 Итого@330"}, []),
    "date left of the page": (TITLE_AND_HEADER | {100: f"{DAY}@-1"}, []),
    "date in another column": (
        TITLE_AND_HEADER | {100: f"{DAY}@40 {DAY}@330", 140: f"{DAY}@330"},
        [{"description": DAY}],
    ),
    "stray word in the date cell": (
        TITLE_AND_HEADER | {100: f"{DAY}@40 12:30@90"},
        [{"date_text": f"{DAY} 12:30"}],
    ),
    "overprinted date": (
        TITLE_AND_HEADER | {100: f"{DAY}@40 {DAY}@40 5@540"},
        [{"date_text": f"{DAY} {DAY}", "amount_text": "5"}, {"date_text": None}],
    ),
    "reordered, cut and unknown labels": (
        {
            40: "расход@40",
            70: "СУММА@40 Метка@100 Дата@200 ĸонтраге@400",
            100: f"5@40 ₽@100 {DAY}@200 Лавка@300",
        },
        [{"amount_text": "5 ₽", "payee": "Лавка"}],
    ),
    "repeated label": (
        {
            40: "Расход@40",
            70: "Дата@40 Сумма@110 Описание@220 Сумма@540",
            100: f"{DAY}@40 1@110 x@220 2@540",
        },
        [{"amount_text": "1 2", "description": "x"}],
    ),
    "uneven baseline orders by height first": (
        TITLE_AND_HEADER | {100: f"{DAY}@40 b@150 b@460", 100.25: "a@110 a@440"},
        [{"payee": "b a", "envelope": "b a"}],
    ),
    "hyphen joins a payee but not a category": (
        TITLE_AND_HEADER
        | {100: f"{DAY}@40 Кафе-@110 Кафе-@220", 110: "бар@110 бар@220"},
        [{"payee": "Кафе-бар", "category": "Кафе- бар"}],
    ),
    "repeated category over two lines": (
        TITLE_AND_HEADER
        | {100: f"{DAY}@40 Еда@220 дома,@240 Еда@280", 110: "дома@220"},
        [{"category": "Еда дома"}],
    ),
    "loose and inner commas": (
        TITLE_AND_HEADER | {100: f"{DAY}@40 A@220 ,@230 B,C@240 ,@260"},
        [{"category": "A, B,C"}],
    ),
    "category of only a comma": (TITLE_AND_HEADER | {100: f"{DAY}@40 ,@220"}, [{}]),
}


def test_extracts_transactions_from_multi_page_statement(spark):
    words = [
        word
        for page, lines in enumerate(STATEMENT, 1)
        for word in make_page_words("s.pdf", page, lines)
    ]
    rows = (
        transactions_from_words(make_df(spark, STATEMENT_WORDS, words))
        .drop("source_file")
        .collect()
    )
    assert sorted(map(tuple, rows)) == [
        (
            1,
            "expense",
            date(2024, 3, 1),
            "Кофе-Хаус",
            "Еда, Дом",
            "обед tie",
            "Карта → Вклад",
            Decimal("1234.50"),
        ),
        (2, "expense", date(2024, 3, 2), None, "Такси", "edge", "Карта", Decimal(300)),
        (3, "expense", date(2024, 3, 3), None, "Еда", None, None, Decimal(50)),
        (4, "income", date(2024, 3, 6), None, "Зарплата", None, None, Decimal(90000)),
    ]


@pytest.fixture(scope="module")
def page_rows(spark):
    words = [
        word
        for case, (lines, _) in PAGE_CASES.items()
        for word in make_page_words(case, 1, lines)
    ]
    return records(
        extract_row_texts(make_df(spark, STATEMENT_WORDS, words))
        .orderBy("seq")
        .drop("seq", "page", "kind")
    )


@pytest.mark.parametrize("case", PAGE_CASES)
def test_page_layout_edge_cases(page_rows, case):
    defaults = dict.fromkeys(page_rows[0]) | {"source_file": case, "date_text": DAY}
    assert [row for row in page_rows if row["source_file"] == case] == [
        defaults | texts for texts in PAGE_CASES[case][1]
    ]


def test_custom_layout_supports_another_export_format(spark):
    english_layout = replace(
        DEFAULT_LAYOUT,
        labels=(("date", "date"), ("paid", "amount")),
        header_tokens=("date", "paid"),
        titles=(("income", ("money", "in")),),
        row_reach=5,
    )
    lines = {
        40: "Money@40 IN@80",
        70: "Date@40 Paid@540",
        100: f"{DAY}@40 7@540",
        106: "8@540",
    }
    extracted_df = transactions_from_words(
        make_df(spark, STATEMENT_WORDS, make_page_words("s.pdf", 1, lines)),
        english_layout,
    )
    assert [(row.kind, row.amount) for row in extracted_df.collect()] == [("income", 7)]


@pytest.mark.parametrize("name", ["table_blocks", "cell_texts"])
def test_chunked_extraction_matches_reference_sql(spark, tmp_path, monkeypatch, name):
    monkeypatch.setattr(blocks, "PAGES_PER_CHUNK", 4)
    data_dir = write_dataset(tmp_path, random_tables(seed=2))
    assert_matches_sql(getattr(statements, name)(spark, data_dir), data_dir, name)


def test_extraction_is_independent_of_input_order(spark, tmp_path):
    data_dir = write_dataset(tmp_path, random_tables(seed=3))
    shuffled_df = (
        Dataset(spark, data_dir).read(STATEMENT_WORDS).orderBy(rand(1)).repartition(5)
    )
    shuffled_df.write.parquet(str(tmp_path / "shuffled"))
    extracted_df = transactions_from_words(
        spark.read.parquet(str(tmp_path / "shuffled"))
    )
    assert_matches_sql(extracted_df, data_dir, "extract_transactions")


LEFT_EDGES = {
    "txn_date": 40,
    "payee": 110,
    "category": 220,
    "description": 330,
    "envelope": 440,
    "amount": 540,
}
NAMES = st.none() | st.lists(
    st.text("ЁёЖжЮюQq7😀", min_size=1, max_size=5), min_size=1, max_size=3
).map(" ".join)
TRANSACTION = st.fixed_dictionaries(
    {
        "txn_date": st.dates(date(1000, 1, 1)),
        "payee": NAMES,
        "category": NAMES,
        "description": NAMES,
        "envelope": NAMES,
        "amount": st.decimals(0, "9999999999.99", places=2),
    }
)


@settings(
    max_examples=4,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
)
@given(transactions=st.lists(TRANSACTION, min_size=25, max_size=50))
def test_render_and_extract_round_trip(spark, transactions):
    pages = [{70: HEADER} for _ in range(0, len(transactions), 20)]
    pages[0] |= TITLE_AND_HEADER
    for index, row in enumerate(transactions):
        amount = f"{row['amount']:,} ₽".replace(",", " ").replace(".", ",")
        cells = row | {"txn_date": f"{row['txn_date']:%d.%m.%Y}", "amount": amount}
        pages[index // 20][100 + 30 * (index % 20)] = " ".join(
            f"{word}@{left + 12 * word_index}"
            for column, left in LEFT_EDGES.items()
            for word_index, word in enumerate((cells[column] or "").split())
        )
    words = [
        word
        for page, lines in enumerate(pages, 1)
        for word in make_page_words("s.pdf", page, lines)
    ]
    extracted_df = transactions_from_words(make_df(spark, STATEMENT_WORDS, words))
    assert records(extracted_df.orderBy("seq").select(*transactions[0])) == transactions
