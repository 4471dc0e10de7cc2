"""Small tables of edge-case values. All data, including corrupted text, is synthetic.

Values are drawn from short lists so that ties, duplicates and conflicts are common.
"""

import csv
import io
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from orderstrata.schemas import ORDER_COLUMNS, QUALITY_RULE_SCHEMA, RULE_SET_SCHEMA
from tests.support import BYTE_ORDER_MARK, order

COLUMN_VALUE_CHOICES = {
    "customer_id": [1, 1, 1, 1, 2, 3, 4, 5, 6, 7, -8, 2**63 - 1, None],
    "product": [
        *["Kettle"] * 6,
        *[" kettle ", "Kettle\t", "Ketle", "Kettles", "Straße", "STRASSE"],
        *["Café", "Cafe\N{COMBINING ACUTE ACCENT}"],
        *[
            '24" Screen',
            "Pan, small",
            "\xa0Pan",
            "🫖",
            "！",
            "ǰ",
            "",
            "   ",
            "x" * 3000,
            None,
        ],
    ],
    "category": [
        "Electronics",
        "Electronics",
        "electronics",
        " Electronics",
        "Garden",
        "",
        None,
    ],
    "quantity": [1, 1, 1, 1, 2, 3, 0, 2**31 - 1, None],
    "unit_price": [
        "10.00",
        "10.00",
        "10.05",
        "2.00",
        "50.00",
        "0.05",
        "0",
        "9999999999.99",
        None,
    ],
    "order_date": [
        *[
            "2023-02-28",
            "2023-12-31",
            "2024-01-01",
            "2024-01-07",
            "2024-02-29",
            "2024-02-29",
        ],
        *[
            "2024-09-30",
            "2024-10-01",
            "2024-12-03",
            "2024-12-31",
            "1970-01-01",
            "1500-06-01",
        ],
        *[
            "2023-02-29",
            "2024-1-5",
            " 2024-01-15",
            "2024-01-15\n",
            "2024-01-15 00:00:00",
        ],
        *["+2024-01-15", "２０２４-01-15", "tbd", "", None],
    ],
    "country": [
        *["Veldoria"] * 6,
        *[
            "veldoria ",
            "Marnesk/South",
            "02",
            "2",
            "50% Lorquay",
            "%41",
            "Zone=4",
            "a:b",
            "O'Dal",
        ],
        *["Мирдавия", "Weißmarren", "null", "[x]{y}*", "a\nb", "", " ", None],
    ],
    "status": [
        *["Completed"] * 8,
        *["Pending"] * 4,
        *[
            "Cancelled",
            "Cancelled",
            "completed",
            " Pending",
            "Completed\t",
            "Refunded",
            "",
            None,
        ],
    ],
}

BAD_NUMBERS = [
    "two",
    "$4.99",
    " 5",
    "5 ",
    "+5",
    "-0",
    "007",
    "1.005",
    "2147483648",
    "9" * 40,
]

# Daylight saving time starts in New York on the second day of this feed.
FEED_START = datetime(2025, 3, 8)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        "raw_orders": _orders(rng, 1500, negative=True),
        "daily_exports": _generate_exports(rng),
        "order_updates": _generate_updates(rng),
        "order_csv_lines": _generate_csv_lines(rng),
        "order_files": _generate_landed_files(rng),
        "business_rules": _generate_rule_sets(),
        "quality_rules": _generate_quality_rules(),
    }


def _orders(
    rng: random.Random, count: int, negative: bool = False, ids: int = 0
) -> list[dict]:
    rows = []
    for _ in range(count):
        values = {
            name: rng.choice(choices) for name, choices in COLUMN_VALUE_CHOICES.items()
        }
        if negative and rng.random() < 0.1:
            values |= {"quantity": rng.choice([-1, 1, -(2**31)]), "unit_price": "-0.05"}
        edge_case_id = rng.choice([0, 0, 0, None, -5, 2**63 - 1])
        order_id = edge_case_id if rng.random() < 0.15 else rng.randrange(ids or count)
        rows.append(order(order_id, **values))
    resubmitted = [
        row | {"order_id": rng.randrange(10**6)} for row in rows[: count // 20]
    ]
    return rows + rng.sample(rows, count // 10) + resubmitted


def _generate_exports(rng: random.Random) -> list[dict]:
    baseline = _orders(rng, 400)
    exports = {
        1: baseline,
        2: baseline[50:] + _orders(rng, 100, negative=True),
        5: [order(None), order(1, status="Refunded")],
        6: [row | {"status": "Pending"} for row in baseline],
        7: baseline[:380],
        9: baseline + [order(n, unit_price="-1", customer_id=-9) for n in range(40)],
    }
    return [
        {"export_date": date(2024, 12, day)} | row
        for day in exports
        for row in exports[day]
    ]


def _generate_updates(rng: random.Random) -> list[dict]:
    rows = []
    for update_id, row in enumerate(_orders(rng, 900, negative=True, ids=150)):
        event_time = FEED_START + timedelta(
            hours=rng.choice([0, 2.5, 24, 26.5, 72, 74.5, 96, 98.5])
        )
        delay = timedelta(
            seconds=rng.choice([-0.5, 0, 60, 3600, 3600.5, 3601, 86400, 400000])
        )
        updated_at = None if rng.random() < 0.1 else event_time
        rows.append(
            {
                "update_id": update_id,
                "updated_at": updated_at,
                "sent_at": event_time + delay,
            }
            | row
        )
    rows += rng.sample(rows, 80) + [rows[0]] * 50
    rng.shuffle(rows)
    return rows


def _generate_csv_record(rng: random.Random, row: dict, columns: list[str]) -> list:
    fields = [row.get(name.strip().lower(), "note") for name in columns]
    if rng.random() < 0.15:
        fields[rng.randrange(len(fields))] = rng.choice(BAD_NUMBERS)
    return rng.choice([fields] * 10 + [fields[:3], fields + [""], fields + ["x", "y"]])


def _to_csv(
    records: list[list], line_ending: str = "\n", quoting: int = csv.QUOTE_MINIMAL
) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_ending, quoting=quoting).writerows(records)
    return buffer.getvalue()


def _generate_csv_lines(rng: random.Random) -> list[dict]:
    header = ",".join(ORDER_COLUMNS)
    files = {"only-header.csv": [header]}
    for name, quoting in [
        ("a b+ü%20.csv", csv.QUOTE_MINIMAL),
        ("quoted.csv", csv.QUOTE_ALL),
    ]:
        records = [
            _generate_csv_record(rng, row, ORDER_COLUMNS) for row in _orders(rng, 400)
        ]
        lines = [
            _to_csv([record], "\n", quoting)[:-1].replace("\n", " ")
            for record in records
        ]
        files[name] = [
            header,
            "",
            *lines,
            header,
            "  ",
            "-- resumed --",
            ",,,,,,,,",
            "1,1,a\\,b",
        ]
    return [
        {"file_name": name, "line_no": line_no, "line_text": line}
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]


def _generate_landed_files(rng: random.Random) -> list[dict]:
    columns = list(ORDER_COLUMNS)
    headers = [
        columns,
        columns[::-1],
        columns[1:],
        [*columns, "gift, note"],
        [*columns, ""],
        ["Status", *columns],
        [f" {name.upper()}" for name in columns],
    ]
    texts = [
        "",
        "",
        "\n\r\n",
        BYTE_ORDER_MARK,
        ",".join(columns),
        ",".join(columns),
        'status\n""\n',
    ]
    texts.append(
        f"a,b,c,d,e,f\n1,{2**31},{2**63},1e5,2024-02-29,\n-1,1,1,{'1' * 39},,\n"
    )
    for header in headers * 3:
        records = [
            _generate_csv_record(rng, row, header)
            for row in _orders(rng, rng.randrange(12))
        ]
        line_ending = rng.choice(["\n", "\r\n", "\n\n"])
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        prefix = rng.choice(["", BYTE_ORDER_MARK, "\n"])
        text = prefix + _to_csv([header, *records], line_ending, quoting)
        texts.append(rng.choice([text, text.removesuffix(line_ending)]))
    return [
        {
            "file_name": f"s {n}.csv",
            "landed_at": FEED_START + timedelta(n % 2),
            "file_text": text,
        }
        for n, text in enumerate(texts + texts[-5:] * 2)
    ]


def _generate_rule_sets() -> list[dict]:
    rows = [
        (
            "standard",
            ["Completed", "Pending", "Cancelled"],
            Decimal("0.1"),
            "Electronics",
        ),
        (
            "a/b=c",
            ["Completed", None, "completed", "Completed"],
            Decimal("0.3333"),
            "Garden",
        ),
        ("", ["Completed", "Refunded", ""], Decimal("1"), ""),
        ("07", ["Completed"], Decimal("9.9999"), "Electronics"),
        ("no category", ["Completed"], Decimal("0.5"), None),
        ("open only", ["Pending"], Decimal("0"), None),
        ("nothing", [], Decimal("0"), None),
    ]
    return [dict(zip(RULE_SET_SCHEMA.fieldNames(), row, strict=True)) for row in rows]


def _generate_quality_rules() -> list[dict]:
    rows = [
        ("enough", "bronze", 1, "min_rows", None, 1, None),
        ("b tie", "bronze", 2, "unique", "product", None, None),
        ("a tie", "bronze", 2, "not_null", "country", None, None),
        ("no threshold", "bronze", 3, "min_rows", None, None, None),
        ("no list", "bronze", 4, "allowed_values", "status", None, None),
        ("empty list", "bronze", 5, "allowed_values", "status", None, []),
        (
            "null entry",
            "bronze",
            6,
            "allowed_values",
            "status",
            None,
            ["Completed", None],
        ),
        ("not in bronze", "bronze", 7, "non_negative", "net_revenue", None, None),
        ("unique id", "silver", 1, "unique", "order_id", None, None),
        ("unique date", "silver", 2, "unique", "order_date", None, None),
        (
            "list on date",
            "silver",
            3,
            "allowed_values",
            "order_date",
            None,
            ["2024-01-01"],
        ),
        ("sign of text", "silver", 4, "non_negative", "product", None, None),
        ("revenue", "silver", 5, "non_negative", "net_revenue", None, None),
        ("hidden column", "silver", 6, "not_null", "discount", None, None),
        ("no column", "silver", 7, "not_null", None, None, None),
        ("unknown check", "silver", 8, "positive", "quantity", None, None),
        ("unknown layer", "platinum", 1, "min_rows", None, 0, None),
    ]
    return [
        dict(zip(QUALITY_RULE_SCHEMA.fieldNames(), row, strict=True)) for row in rows
    ]
