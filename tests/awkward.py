"""Generate random test tables with many ties, nulls, duplicates and boundary values. All data is synthetic."""

from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

from ledgerloom import schemas
from ledgerloom.schemas import DIMENSION_TABLES, FACTS, KINDS, LEDGERS, ROW_KEY, Table
from tests.building import at, make_request, write_table

PAYEES = [
    *(
        None,
        "",
        " ",
        "Лавка",
        "Лавка ",
        "лавка",
        "Лавка\t",
        "Лавка\u00a0",
        "ООО Рога, копыта",
        "!!!",
        "?",
        "ﬁrm",
        "😀 Кафе",
    ),
    *(
        "Пекарня Ёжик",
        "Пекарня Ежиĸ",
        "Пекарня Ежики",
        "Пекарня Ужики",
        "Пекарняя Ужики",
    ),
    *("abcdefg", "abcdefgh", "я" * 60),
]
CATEGORIES = [
    *("", "Еда", "Еда", "Еда", "Еда ", " Еда", "еда", "Ёлка", "Дом", "Home"),
    *("Еда, Дом", "Еда,Дом", "Дом,  Еда, Дом, Авто", ", Дом", ", "),
]
ENVELOPES = [
    "",
    " ",
    "Карта",
    "Карта",
    "Карта",
    "Карта ",
    "Карта → Вклад",
    "Вклад →  Счёт → ",
    " → ",
    "А, Б",
    "Копилка",
]
AMOUNTS = [
    "100.00",
    "100.00",
    "100.00",
    "0.00",
    "-100.01",
    "0.01",
    "55.55",
    "120.00",
    "70.00",
    "9999999999.99",
]
FILES = [
    "a/1.pdf",
    "a/2.pdf",
    "a/b/3.pdf",
    "A/1.pdf",
    "я/1.pdf",
    "/rooted.pdf",
    "loose.pdf",
    "😀/1.pdf",
    "ﬁ/1.pdf",
]

LABEL_WORDS = [
    "Контрагент",
    "Контраге",
    "КАТЕГОРИЯ",
    "ĸатегория",
    "Описание",
    "Наличность",
    "Сумма",
    "Дата",
    "Метка",
]
MARKER_WORDS = [
    "Расход",
    "РАСХОД",
    "доход\u00a0",
    "Доход",
    "Перевод",
    "Пёреводы",
    "Итого",
    "Продажа актива",
    "Перевод,",
]
DATE_WORDS = [
    "05.03.2024",
    "06.03.2024",
    "29.02.2024",
    "31.02.2024",
    "01.01.0000",
    "5.3.2024",
    "05.03.2024\n",
]
CELL_WORDS = [
    *(
        "Еда",
        "Еда,",
        "Дом,,",
        "Дом,\u00a0",
        ",",
        "Кафе-",
        "-",
        "бар",
        "Таĸси",
        "a\u2003b",
        "\u00a0",
        "",
        "→",
        "Карта",
    ),
    *(
        "12",
        "1\u00a0234,505",
        "7.",
        ",5",
        "1.2,3",
        "₽",
        "₽",
        "−3",
        "$",
        "9999999999,995",
        "٣",
    ),
]


def random_date(rng: Random) -> date:
    """Return a random date, usually within a 12-day range and otherwise from a series spaced 30 days apart."""
    if rng.random() < 0.7:
        return date(2024, 2, 26) + timedelta(days=rng.randrange(12))
    return date(2022, 12, 31) + timedelta(days=30 * rng.randrange(14))


def random_entry(rng: Random) -> dict:
    return {
        "kind": rng.choice(("expense", *KINDS)),
        "txn_date": random_date(rng),
        "payee": rng.choice(["Лавка", rng.choice(PAYEES)]),
        "category": rng.choice(["Еда", rng.choice(CATEGORIES)]),
        "description": rng.choice([None, "", "обед", "чай, кофе"]),
        "envelope": rng.choice(["Карта", rng.choice(ENVELOPES)]),
        "amount": Decimal(rng.choice(AMOUNTS)),
        "source_file": rng.choice(FILES),
        "loaded_at": at(
            -24 * rng.choice([299, 299, 306, 330, 700]) - rng.choice([0, 0.001])
        ),
    }


def random_ledgers(rng: Random, max_rows: int) -> list[dict]:
    return list(
        {
            tuple(row[column] for column in ROW_KEY): row
            for row in (random_entry(rng) for _ in range(max_rows))
        }.values()
    )


def random_queue(
    rng: Random, ledgers: list[dict], num_requests: int
) -> tuple[list[dict], list[dict]]:
    """Generate load requests that repeatedly reload a few files, and parsed rows with frequent key conflicts."""
    conflict_rows = rng.sample(ledgers, min(12, len(ledgers))) + [
        random_entry(rng) for _ in range(12)
    ]
    files = [*FILES[:6], *(f"new/{index}.pdf" for index in range(num_requests // 3))]
    requests = [
        make_request(load_id, rng.choice(files), rng.randrange(-800, -700, 4))
        for load_id in range(num_requests)
    ]
    rows = []
    for load_id in range(num_requests + 2):
        for seq in rng.sample(range(20), rng.randrange(7)):
            row = random_entry(rng) | {"load_id": load_id, "seq": seq}
            if rng.random() < 0.8:
                conflict_row = rng.choice(conflict_rows)
                row |= {column: conflict_row[column] for column in ROW_KEY}
            row |= {
                column: None
                for column in ("category", "envelope")
                if row[column] == "" and rng.random() < 0.5
            }
            if rng.random() < 0.08:
                invalid_values = [
                    {"txn_date": None},
                    {"amount": None},
                    {"amount": Decimal(-(10**10)), "txn_date": None},
                ]
                row |= rng.choice(
                    [
                        *invalid_values,
                        {"amount": Decimal(10**10)},
                        {"kind": "transfer", "amount": None},
                    ]
                )
            rows += [row] * rng.choice([1, 1, 1, 2])
    return requests, rows


def random_page(rng: Random, source_file: str, page_number: int) -> list[dict]:
    """Generate a page of randomly ordered headers, section markers and rows, on a coarse grid so distances often tie."""
    positioned_words, top = [], rng.choice([-30, -1, 20])
    for _ in range(rng.randrange(4, 24)):
        line_type = rng.choice(
            ["header", "marker", "row", "row", "row", "row", "cells"]
        )
        line = [
            (rng.choice(CELL_WORDS + DATE_WORDS[:1]), rng.randrange(0, 480, 20))
            for _ in range(rng.randrange(9))
        ]
        if line_type == "header":
            labels = [
                (label, rng.randrange(-40, 400, 40))
                for label in rng.sample(LABEL_WORDS, rng.randrange(6))
            ]
            line = [
                ("Дата", rng.choice([0, 40])),
                ("Сумма", 400),
                *labels,
                *[("Итого", 300)] * (rng.random() < 0.1),
            ]
        elif line_type == "marker":
            line = [(word, 40) for word in rng.choice(MARKER_WORDS).split(" ")] + line[
                :3
            ]
        elif line_type == "row":
            line += [
                (rng.choice(DATE_WORDS), rng.choice([40, 40, 0, -5]))
            ] * rng.choice([1, 1, 1, 2])
        positioned_words += [
            (text, x0, top + rng.choice([0] * 12 + [0.5, -0.25, 0.25]))
            for text, x0 in line
        ]
        top += rng.choice([1, 3, 6, 7, 10, 10, 20, 21])
    rng.shuffle(positioned_words)
    return [
        {
            "source_file": source_file,
            "page": page_number,
            "word_seq": seq,
            "text": text,
            "x0": float(x0),
            "top": float(top),
        }
        for seq, (text, x0, top) in enumerate(positioned_words, 1)
    ]


def random_tables(seed: int) -> dict[Table, list[dict]]:
    rng = Random(seed)
    ledgers = random_ledgers(rng, 900)
    requests, parsed_rows = random_queue(rng, ledgers, 60)
    dimension_values = {"payee": PAYEES, "category": CATEGORIES, "envelope": ENVELOPES}
    member_ids = [None, -1, 0, 1, 2, 3, 5, 2**40]
    facts = [
        row
        | {f"{dimension}_id": rng.choice(member_ids) for dimension in dimension_values}
        for row in rng.sample(ledgers, 200)
    ]
    facts += rng.choices(facts, k=40)
    words = [
        word
        for key in FILES
        for page_number in rng.sample(range(1, 90), 30)
        for word in random_page(rng, key, page_number)
    ]
    duplicate_page_words = [
        word | {"page": word["page"] + 90} for word in words if word["page"] <= 3
    ]
    return {
        schemas.INBOX_OBJECTS: [
            {
                "source_file": key,
                "last_modified": at(index % 2),
                "content": b"\xff" * (index % 3),
            }
            for index, key in enumerate(FILES)
        ],
        schemas.STATEMENT_FILES: [
            {
                "source_file": key,
                "size_bytes": rng.randrange(3),
                "last_modified": at(-24 * rng.choice([298, 299])),
            }
            for key in [*FILES[1:], "a/unloaded.pdf"]
        ],
        schemas.STATEMENT_WORDS: words + duplicate_page_words,
        schemas.LOAD_REQUESTS: requests,
        schemas.PARSED_TXNS: parsed_rows,
        **{
            table: [row for row in ledgers if row["kind"] == kind]
            for kind, table in LEDGERS.items()
        },
        **{
            table: [row for row in facts if row["kind"] == kind]
            for kind, table in FACTS.items()
        },
        **{
            table: [
                {
                    f"{dimension}_id": member_id,
                    dimension: rng.choice([None, *dimension_values[dimension][:5]]),
                }
                for member_id in range(-4, stop_id)
            ]
            for (dimension, table), stop_id in zip(DIMENSION_TABLES.items(), (4, 0, 3))
        },
    }


def write_dataset(directory: Path, tables: dict[Table, list[dict]]) -> str:
    for table, rows in tables.items():
        write_table(directory / f"{table.name}.parquet", table, rows)
    return str(directory)
