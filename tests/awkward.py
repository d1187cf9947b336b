"""Small tables covering the edge cases the model allows. All data, including the malformed CSV, is synthetic."""

import random
from decimal import Decimal

from tests.builders import make_calendar, make_csv_lines, feed_entry, line, money

LARGEST_ID = 2**63 - 1
EDGE_CASE_NAMES = (
    "",
    " ",
    "NULL",
    "Total",
    "all",
    "Lighting",
    "Lighting ",
    "lighting",
    "Caf\u00e9",
    "Cafe\u0301",
    '"',
    '""',
    'say "hi", twice',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "\n",
    "cr\rand\r\ncrlf",
    "\ttab\t",
    "# not a comment",
    "\ufeffmarked",
    "\uffee",
    "\U0001f6d2\u5e97",
    "long " * 900,
)

FACT_CSV = (
    "1,20250101,1,1,1,1,2,10.00,4.00,20.00,1.00,19.00,8.00,11.00",
    '"2","20250102","1","1","1","1","-2","10","4","-20","","-20","-8","-12"',
    "3,20250230,1,1,1,1,1,0.005,-0.005,0.00499999999999999999999999999999999999999999999,,1,1,1",
    "0004,-0,1,1,1,1,2147483647,9999999999999999.994,0,0,0,0,0,0",
    f"{LARGEST_ID},{-LARGEST_ID - 1},1,1,1,1,-2147483648,1,1,1,1,1,1,1",
    "5,20250101,1,1,1,1,2147483648,1,1,1,1,1,1,1",
    "6,20250101,1,1,1,1,1,9999999999999999.995,1,1,1,1,1,1",
    f"{LARGEST_ID + 1},20250101,1,1,1,1,1,1,1,1,1,1,1,1",
    "7,20250101,1,1,1,1,1,1,1,1,1,1,1,1\n",
    "8,20250101,1,1,1,1,1,1,1,1,1,1,1,1\r",
    " 9,20250101,1,1,1,1,1,1,1,1,1,1,1,1",
    "+10,20250101,1,1,1,1,1,1,1,1,1,1,1,1",
    "11,20250101,1,1,1,1,1.0,1,1,1,1,1,1,1",
    "12,20250101,1,1,1,1,1,1.,.5,1,1,1,1,1",
    "13,20250101,1,1,1,1,1,1e2,1,1,1,1,1,1",
    '14,20250101,1,1,1,1,1,"1,5",1,1,1,1,1,1',
    "\u0661\u0665,20250101,1,1,1,1,1,1,1,1,1,1,1,1",
    '16,20250101,1,1,1,1,1,"1,1,1,1,1,1,1',
    "17,20250101,1,1,1,1,1,1,1,1,1,1,1",
    "18,20250101,1,1,1,1,1,1,1,1,1,1,1,1,",
    "19,20250101,1,1,1,,1,1,1,1,1,1,1,1",
    "",
    " ",
    "1,20250301,1,1,1,1,3,10.00,4.00,30.00,0,30.00,12.00,18.00",
    "1,20250401,1,1,1,1,three,10.00,4.00,30.00,0,30.00,12.00,18.00",
)
CUSTOMER_CSV = (
    '1,"Renamed, ""Ltd""",SMB,1',
    '"900",NULL, Consumer ,"-77"',
    '901,"ends in \\",back\\slash,1',
    '902,"""",",",1',
    '903,"",SMB,1',
    "904,,SMB,1",
    '905,in"side,SMB,1',
    '906,"closed"early,SMB,1',
    '907,"open,SMB,1',
    "908,Five,SMB,1,1",
    f"{LARGEST_ID + 1},Too large,SMB,1",
    '909,"' + 'quoted "" and long, ' * 2000 + '",SMB,1',
    "2,Same,SMB,1",
)


def make_edge_case_tables(seed: int = 1) -> dict[str, list]:
    """Generate tables with frequent ties and zero sums, negative and extreme IDs, and orphans for every foreign key."""
    rng = random.Random(seed)
    days = [
        day
        for day in make_calendar(2023, 2026)
        if day["year_month"] != "2024-07" and day["date_key"] <= 20260314
    ]
    customers = [-LARGEST_ID - 1, -15, -4, 0, *range(1, 37), LARGEST_ID]
    products = [-3, 0, *range(1, 23), LARGEST_ID]
    regions = {
        -1: "Norvask Coast",
        1: "Keshol Delta",
        2: "Keshol Delta",
        3: "Total",
        4: "",
        5: "keshol delta",
        9: "\n",
    }
    channels = {
        1: "Online",
        2: "Online",
        3: "Retail",
        4: "Wholesale",
        5: "Online ",
        6: "",
    }
    months = [
        f"{year}-{month:02d}"
        for year in range(2023, 2027)
        for month in range(1, 13)
        if rng.random() < 0.8
    ]

    def sample_foreign_keys() -> dict:
        return {
            "product_id": rng.choice([*products, 777]),
            "region_id": rng.choice([*regions, 777]),
            "channel_id": rng.choice([*channels, 777]),
            "customer_id": rng.choice([*customers, *[1] * 20, -5, -1234, 777, 12345]),
        }

    transaction_ids = [-LARGEST_ID - 1, LARGEST_ID, 0]
    transaction_ids += rng.sample(range(-3000, 0), 300) + rng.sample(
        range(2**40, 2**40 + 900), 400
    )
    fact_rows = [
        line(
            f"{rng.choice(months)}-{rng.choice([1, 2, 15, 30, 31]):02d}",
            rng.choice([0, 0.5, -0.5, 10, -10, 10, 100, 115]),
            rng.choice([0, 0.5, -2.5, 7]),
            transaction_id=transaction_id,
            quantity=rng.choice([-50, -1, 0, 1, 1, 1, 4, 5, 51]),
            discount_amt=money(rng.choice([0, 0, 0.59, 0.6, 0.8, -1.79])),
            **sample_foreign_keys(),
        )
        for transaction_id in transaction_ids
    ]
    fact_rows += [
        line(
            "2023-05-05", "8999999999999999.99", "8999999999999999.99", transaction_id=n
        )
        for n in (1, 2, 3)
    ]
    fact_rows += [
        line("2025-05-05", 0, transaction_id=4, quantity=-(2**31)),
        line("0", 5, transaction_id=5),
    ]

    feed = []
    for entry_id in rng.sample(range(-500, 500), 400):
        row = feed_entry(
            entry_id,
            rng.choice(
                [
                    "2025-12-31T23:59:59.999999",
                    "2026-01-01",
                    "2026-01-01",
                    "2026-03-29T02:30",
                ]
            ),
            rng.choice([*transaction_ids[:60], *range(10, 130)]),
            f"{rng.choice([*months, '2024-07', '2028-02', '1999-12'])}-{rng.choice([1, 28]):02d}",
            quantity=rng.choice([-3, 0, 1, 7]),
            discount_rate=rng.choice(
                [
                    None,
                    Decimal("0.005"),
                    Decimal("0.125"),
                    Decimal("1.000"),
                    Decimal("-0.050"),
                ]
            ),
            **sample_foreign_keys(),
        )
        row.update({column: None for column in list(row)[2:] if rng.random() < 0.03})
        feed += [row] * rng.choice([1, 1, 1, 2, 5])
    rng.shuffle(feed)

    def make_weight_rows(*columns: list) -> list[tuple]:
        return [
            (
                *[rng.choice([*column, None]) for column in columns],
                rng.choice([None, -1, 0, 1, 2, 7, 40, 40]),
            )
            for _ in range(120)
        ]

    return {
        "fact_sales": fact_rows,
        "dim_date": days,
        "dim_product": [
            (
                key,
                rng.choice(EDGE_CASE_NAMES),
                rng.choice(EDGE_CASE_NAMES),
                money(rng.choice([0, 3])),
                money(rng.choice([0, 1, 9.99])),
            )
            for key in products
        ],
        "dim_region": [
            (key, name, rng.choice(EDGE_CASE_NAMES)) for key, name in regions.items()
        ],
        "dim_channel": list(channels.items()),
        "dim_customer": [
            (
                (2, "Same", "SMB", 1)
                if key == 2
                else (
                    key,
                    name,
                    rng.choice(["SMB", "smb", ""]),
                    rng.choice([-1, 1, 1, 2, 3, 777]),
                )
            )
            for key, name in zip(customers, EDGE_CASE_NAMES * 2)
        ],
        "sales_feed": feed,
        "csv_lines": [
            *make_csv_lines("b.csv", "fact_sales", *FACT_CSV),
            *make_csv_lines(
                "B.csv", "fact_sales", "2,20250102,1,1,1,1,1,1,1,1,1,1,1,1"
            ),
            *make_csv_lines("\uffee.csv", "dim_customer", *CUSTOMER_CSV),
            *make_csv_lines(
                "\U0001f6d2.csv", "dim_customer", "900,Later by code point,SMB,1"
            ),
            ("headless.csv", 1, "fact_sales", "20,20250101,1,1,1,1,1,1,1,1,1,1,1,1"),
            ("other.csv", 2, "dim_region", "1,North,Arvenia"),
        ],
        "month_weights": make_weight_rows([2023, 2024, 2025], list(range(0, 14))),
        "product_weights": [
            *make_weight_rows([*products, 777]),
            (1, 2**31 - 1),
            (1, 2**31 - 1),
        ],
        "region_weights": [
            *make_weight_rows([2024, 2025], [*regions, 777]),
            (2023, 1, 0),
        ],
        "channel_weights": make_weight_rows([2023, 2024, 2025], [*channels, 777]),
    }
