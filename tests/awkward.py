"""Small synthetic versions of all input tables, covering edge cases and malformed rows."""

import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.support import number_lines

HIGHEST, LOWEST = 2**63 - 1, -(2**63)

_EDGE_CASE_NUMBERS = [
    "",
    " ",
    "+3",
    "-0",
    " 4 ",
    "007",
    "3.0",
    "3.",
    ".5",
    "1e3",
    "NaN",
    "Infinity",
    "4d",
    "0x10",
    "1_0",
    "٣",
    "\u22125",
    "5\u00a0",
    "5\u2028",
    "5\r",
    "5\x0b",
    "--1",
    "+",
    "1 2",
    str(HIGHEST),
    str(LOWEST),
    str(HIGHEST + 1),
    "0" * 30 + "7",
    "9" * 15 + ".995",
    "9" * 16,
    "-2.675",
    "1." + "4" + "9" * 45,
]


def generate_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    items = [7, 8, 9, 10, 11, 27, -17, HIGHEST]
    users = [*range(-5, 70), HIGHEST, LOWEST]
    nodes = [5306, 14, 0, -3, HIGHEST, LOWEST, *range(20, 45)]
    return {
        "ratings": _generate_ratings(rng, users, items),
        "item_names": [
            (
                order,
                rng.choice([*items[1:], 99, None]),
                rng.choice(["", " Pad ", "Álm", "ALM", "\U0001f702", None]),
            )
            for order in rng.sample(range(100), 20)
        ],
        "purchases": _generate_purchases(rng),
        "weather": _generate_weather(rng),
        "edges": _edges(rng, nodes),
        "rating_lines": _lines(
            rng,
            "\t",
            [
                [
                    rng.choice(users),
                    rng.choice(items),
                    rng.choice([4, 4.5, 5]),
                    rng.randrange(10**10),
                ]
                for _ in range(700)
            ],
        ),
        "item_name_lines": number_lines(
            [
                b"8|Eight|x",
                b"9||x",
                b"9||",
                b"10",
                b"",
                b" 11 | caf\xe9 |",
                b"27|\xf0\x9f\x9c|",
                b"x|y",
                b"8|Again",
            ]
            + [
                b"-17|\xed\xa0\x80\xc0\xaf\xe2\x82",
                b"|No id",
                b"12|Unrated",
                b"8|Again",
                b"\xff7|Bad id",
            ]
        ),
        "purchase_lines": _lines(
            rng,
            ",",
            [
                [rng.randrange(-2, 9), 1, f"{rng.uniform(-20, 50):.3f}"]
                for _ in range(60)
            ],
        ),
        "people_lines": _lines(
            rng,
            ",",
            [
                [
                    1,
                    rng.choice(["Ana", "ana", " Ana", "", '"Bo"', "～", "\U0001f702"]),
                    age,
                    rng.randrange(-9, 9),
                ]
                for age in rng.choices(range(-1, 6), k=60)
            ]
            + [[2, "Max", 3, HIGHEST]] * 3,
        ),
        "weather_lines": _lines(
            rng,
            ",",
            [
                [
                    rng.choice(["S1", "s1", "S1 ", ""]),
                    "",
                    rng.choice(["TMIN", "TMAX", "tmin"]),
                    rng.randint(-300, 299),
                ]
                for _ in range(60)
            ],
        ),
        "adjacency_lines": number_lines(
            [
                " ".join(map(str, rng.choices(nodes, k=rng.randrange(1, 5)))) + " "
                for _ in range(50)
            ]
            + [
                "5306\t21  22\x0c23",
                " 21 14 14",
                "22 112",
                "",
                " \t ",
                "77",
                "77",
                "20 ?",
                "20,21",
                "20\u00a021",
            ]
            + [f"23 {number}" for number in _EDGE_CASE_NUMBERS]
        ),
        "node_name_lines": number_lines(
            [
                '5306 "ONE"',
                '5306 "TWO"',
                '14\t" PAD\t"',
                '21 "OPEN',
                '22 "A "B" C"',
                '23 ""',
                '24 "" ',
                "25 bare",
            ]
            + [
                'x "BAD"',
                '"NO ID"',
                "",
                '26 "\u00a0NB\u00a0"',
                '+027 "SIGNED"',
                f'{HIGHEST + 1} "BIG"',
            ]
        ),
    }


def _lines(rng: random.Random, separator: str, records: list[list]) -> list[tuple]:
    """Return the records as delimited lines, shuffled together with lines that corrupt each field in turn."""
    lines = [separator.join(map(str, record)) for record in records]
    malformed_lines = [
        "",
        "   ",
        separator * 4,
        "1",
        f"1{separator}2{separator}",
        f"1{separator}2{separator}{separator}4",
    ]
    for field_index in range(len(records[0])):
        for number in _EDGE_CASE_NUMBERS:
            fields = [*map(str, rng.choice(records))]
            fields[field_index] = number
            malformed_lines.append(separator.join(fields))
    rows = number_lines(lines + lines[:3], "clean.txt") + number_lines(
        malformed_lines, "broken.txt", first=10_000
    )
    return rng.sample(rows, len(rows))


def _generate_ratings(
    rng: random.Random, users: list[int], items: list[int]
) -> list[tuple]:
    start = datetime(1969, 12, 31, 12)
    rows = []
    for _ in range(900):
        item = rng.choice(items)
        rating = {9: 4.0, 10: 0.0, 11: rng.choice([1.0, 5.0, -0.0])}.get(
            item, rng.choice([3.5, 4.0, 5.0])
        )
        rows.append(
            (
                rng.choice([*users, *[3] * 20]),
                item,
                rating,
                start + timedelta(minutes=10 * rng.randrange(300)),
            )
        )
    for field_index in range(4):
        rows += [
            (*row[:field_index], None, *row[field_index + 1 :]) for row in rows[:10]
        ]
    rows += [(1, 7, value, start) for value in (math.nan, math.inf, -math.inf)]
    rows += [(80, 50, 2.0, start), (80, 51, 3.0, start)] * 8 + [
        (81, 52, 1.0, None),
        (82, 53, math.nan, None),
    ]
    return rng.sample(rows, len(rows))


def _generate_purchases(rng: random.Random) -> list[tuple]:
    rows = [
        (
            rng.choice([0, 0, 0, *range(-2, 20)]),
            1,
            Decimal(rng.randrange(-2000, 9000)) / 100,
        )
        for _ in range(120)
    ]
    max_amount = Decimal("9999999999999999.99")
    ties = [
        (30, None, Decimal("5.00")),
        (31, 1, Decimal("5.00")),
        (32, 1, Decimal("0.00")),
    ]
    return [
        *rows,
        *ties,
        (HIGHEST, 1, max_amount),
        (HIGHEST, 1, max_amount),
        (None, 1, max_amount),
        (33, 1, None),
    ]


def _generate_weather(rng: random.Random) -> list[tuple]:
    days = [date(2023, month, day) for month in range(1, 13) for day in (1, 28)] + [
        date(2024, 12, 31),
        None,
    ]
    return [
        (
            rng.choice(["S1", "S1", "s1", "S1 ", "", None]),
            rng.choice(days),
            rng.choice(["TMIN", "TMIN", "TMAX", "PRCP", "tmin", None]),
            rng.choice(
                [-50.0, -50.0, -0.0, 0.0, 12.5, 80.0, 95.0, math.nan, -math.inf, None]
            ),
        )
        for _ in range(900)
    ] + [
        ("S1", days[0], "TMIN", 9000.0),
        ("undated", None, "TMIN", 1.0),
        ("brief", days[0], "TMIN", 1.0),
    ]


def _edges(rng: random.Random, nodes: list[int]) -> list[tuple]:
    rows = [(rng.choice([5306] * 4 + nodes), rng.choice(nodes)) for _ in range(110)]
    chain = [(5306, 100), *((node, node + 1) for node in range(100, 114))]
    special_cases = [
        (200, 201),
        (201, 200),
        (300, 300),
        (None, 14),
        (400, None),
        (None, None),
        (5306, 5306),
    ]
    return rows + rows[:15] + chain + special_cases
