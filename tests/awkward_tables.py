"""Small input tables with edge cases in nearly every row and a hot pharmacy/drug key covering a third of the sales.

All names, numbers and malformed strings are synthetic test data.
"""

import json
import random
from datetime import date, datetime, timedelta

from rxtide.domain import ATC_CODES, PROVINCES, SEASONS
from rxtide.schema import REQUEST_FIELDS, SALES_TYPES, SOURCE_NAMES

PHARMACIES = [
    "Hillside",
    "hillside",
    "Hillside ",
    'Lake, "North"',
    "Caf\N{LATIN SMALL LETTER E WITH ACUTE}",
    "Cafe\N{COMBINING ACUTE ACCENT}",
    "\N{PILL}",
    "\N{FULLWIDTH LATIN CAPITAL LETTER A}",
    "",
    "ALL",
]
DRUGS = [f"DRUG {letter}" for letter in "ABCDEFGHIJK"] + [
    "",
    "ALL",
    "two\nlines",
    "x" * 300,
]
TEXTS = {
    "province": [*PROVINCES, "eastern", "Unknown", "ALL"],
    "atc_code": [*ATC_CODES, "r03", "Unknown"],
    "season": [*SEASONS, "Itumba ", "icyi", ""],
    "population_density": ["low", "medium", "high", "High", "urban"],
    "income_level": ["low", "medium", "higher", "high", "LOW", ""],
    "supply_chain_delay": ["None", "Low", "High", None, None],
    "center_type": ["Retail", "Clinic", "Hospital"],
}
INVALID_NUMBERS = ["", " ", "NaN", "inf", "1e999", "1d", "0x10", "1,5", "٣"]
EDGE_CASE_NUMBERS = [
    *INVALID_NUMBERS,
    "1e2",
    " 7\t",
    "+1",
    "-0",
    ".5",
    "3.",
    "-4",
    "1e6",
]
EDGE_CASE_DATES = [
    "",
    "soon",
    "2024-02-30",
    "2024-1-5",
    "2024-01-05Z",
    "2024-01-05 24:00:00",
    "2024-01-05 10:00",
    "0000-01-01",
    " 2024-02-29\t",
    "2024-03-01T23:59:59",
    "2018-01-01",
    "2031-01-01",
]
EDGE_CASE_BODIES = [
    None,
    "",
    "42",
    "null",
    "{}",
    "[]",
    '"text"',
    "stock=1",
    "{'Drug_ID': 'A'}",
    '{"Drug_ID": "A"} trailing',
    '{"Drug_ID": "A"}, {"Drug_ID": "B"}',
    '[{"Drug_ID": "A"}',
    '{"records": null, "predictions": [{}]}',
    '{"records": {"Drug_ID": "A"}}',
    '{"predictions": "[{}]"}',
    '{"records": [], "Drug_ID": "A"}',
    '[{}, null, 3, "x", [{}], true]',
    '{"drug_id": "A", "Pharmacy_Name": {"Drug_ID": "B"}, "Province": true, "Season": 4, "available_stock": [1]}',
    '{"Pharmacy_Name": 12, "Drug_ID": 3.5, "s-Date": false, "E-Date": {}}',
    r'{"Pharmacy_Name": 12, "Drug_ID": "\u00e9\n\"", "s-Date": "2024-01-01", "E-Date": null, "Price_Per_Unit": 1.5e1}',
]


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    return {
        "pharmacy_sales": _sales(rng),
        "export_lines": _random_export_lines(rng),
        "range_requests": _requests(rng, first_id=1000),
        "point_requests": _requests(rng, first_id=5000),
        "request_payloads": _random_payloads(rng),
        "market_requests": _random_market_requests(rng),
    }


def _random_sale(rng: random.Random) -> dict:
    day = date(2025, 2, 20) - timedelta(
        days=rng.choice([rng.randrange(4), rng.randrange(35), rng.randrange(400)])
    )
    midnight = datetime(day.year, day.month, day.day)
    is_hot_key = rng.random() < 1 / 3
    price = rng.choice(
        [
            0.0,
            20.0,
            20.0,
            40.0,
            50.0,
            round(rng.uniform(1, 90), 2),
            round(rng.uniform(1, 90), 2),
        ]
    )
    sale = {
        **{name: rng.choice(options) for name, options in TEXTS.items()},
        "pharmacy_name": PHARMACIES[0] if is_hot_key else rng.choice(PHARMACIES),
        "drug_id": DRUGS[0] if is_hot_key else rng.choice(DRUGS),
        "sale_date": day,
        "units_sold": rng.choice(
            [0, 0, -3, 1, 10, 10, rng.randrange(150) - int(price)]
        ),
        "available_stock": rng.choice(
            [-1, 0, 7, 49, 50, 70, 100, 140, 300, rng.randrange(3000)]
        ),
        "price_per_unit": rng.choice([price] * 30 + [float("nan"), float("inf")]),
        "promotion": rng.choice([0, 0, 1, 1, 2]),
        "effectiveness_rating": rng.randrange(11),
        "sale_timestamp": midnight
        + timedelta(microseconds=rng.randrange(86_400_000_000)),
        "stock_entry_timestamp": midnight
        + timedelta(
            hours=rng.choice([6, 0, -6, -24, -500]), microseconds=rng.randrange(2)
        ),
        "expiration_date": midnight
        + timedelta(hours=rng.choice([-30, -1, 0, 167, 168, 719, 720, 9000])),
        "disease_outbreak": rng.choice(
            [-1.0, 0.0, 0.3, 0.5, 1.0, 1.2, 1.5, 2.0, 2.1, float("nan")]
        ),
        "competitor_count": rng.choice([None, None, rng.randrange(9)]),
        "time_on_market": rng.randrange(100) if day.year == 2025 else None,
        "holiday_week": 1,
        "availability_score": rng.choice(
            [0.1, 0.1, 0.1, round(rng.random(), 2), round(rng.random(), 2)]
        ),
    }
    return {
        name: None if rng.random() < 0.06 else value for name, value in sale.items()
    }


def _sales(rng: random.Random) -> list[dict]:
    rows = [_random_sale(rng) for _ in range(700)]
    rows += [
        *rng.sample(rows, 40),
        {},
        {},
        {"pharmacy_name": "No drugs", "units_sold": 4, "available_stock": 9},
    ]
    ids = [*rng.sample(range(-1000, 1000), len(rows) - 2), 2**63 - 1, -(2**63)]
    rng.shuffle(ids)
    return [{**row, "row_id": row_id} for row, row_id in zip(rows, ids)]


def _random_export_lines(rng: random.Random) -> list[dict]:
    def make_csv_field(value: object, dtype: str) -> str:
        edge_cases = (
            EDGE_CASE_DATES
            if dtype in ("date", "timestamp_ntz")
            else [*EDGE_CASE_NUMBERS, "12.0", "12.5", "3000000000", "9" * 19]
        )
        text = "" if value is None else str(value).replace("\n", " ")
        text = (
            rng.choice([*edge_cases, "NA", "null", "None", " NA"])
            if rng.random() < 0.2
            else text
        )
        return (
            '"' + text.replace('"', '""') + '"'
            if rng.random() < 0.1 or set(text) & set('",')
            else text
        )

    rows = []
    for file_id in range(12):
        columns = rng.sample(list(SALES_TYPES), rng.randrange(17, 24))
        columns += rng.sample(["province", "Unnamed: 0", "Notes"], 2)
        lines = [",".join(SOURCE_NAMES.get(name, name) for name in columns)]
        for _ in range(rng.choice([0, 1, 20, 60])):
            sale = _random_sale(rng)
            fields = [
                make_csv_field(sale.get(name), SALES_TYPES.get(name))
                for name in columns
            ]
            malformed = [
                [""],
                [" "],
                fields[:5],
                [*fields, ""],
                [*fields[:3], '"open'],
                ['5" tape', '"a"b'],
            ]
            malformed.append(['"' + "y," * 9000 + '"'])
            lines.append(
                ",".join(rng.choice(malformed) if rng.random() < 0.25 else fields)
            )
        rows += [
            {"file_id": file_id, "line_no": file_id + 3 * index, "line_text": line}
            for index, line in enumerate(lines)
        ]
    return rng.sample(rows, len(rows))


def _random_request(rng: random.Random) -> dict:
    start = date(2024, 1, 1) + timedelta(
        days=rng.choice([*range(0, 400, 13), 58, 59, -1825, -1826, 1820])
    )
    request = {
        "pharmacy_name": rng.choice(PHARMACIES[:6]),
        "drug_id": rng.choice(DRUGS[:3]),
        "province": rng.choice(PROVINCES),
        "atc_code": rng.choice([*ATC_CODES, "Unknown"]),
        "season": rng.choice(SEASONS),
        "supply_chain_delay": "Low",
        "population_density": rng.choice(["low", "medium", "high", " HIGH\t"]),
        "income_level": rng.choice(["low", "medium", "higher", "high", "Low "]),
        "available_stock": str(
            rng.choice([0, 49, 50, 99.5, 100, 300, 700, 1000, 1001, 8400, 100000])
        ),
        "price_per_unit": rng.choice(
            ["0.01", "16", "19.99", "20", "30", "35", "40", "45", "50", "80", "10000"]
        ),
        "effectiveness_rating": rng.choice(["1", "3", "5", "8", "10"]),
        "competitor_count": rng.choice(["2", "77"]),
        "time_on_market": "14",
        **{
            name: rng.choice(["0", "0", "1", "0.5"])
            for name in ("promotion", "disease_outbreak", "holiday_week")
        },
        "start_date": str(start),
        "end_date": str(
            start
            + timedelta(days=rng.choice([0, 1, 3, 7, 29, 183, 365, 1095, 1096, -1]))
        ),
        "target_date": f"{start}{rng.choice(['', ' 18:00:00'])}",
        "expiration_date": f"{start + timedelta(days=rng.choice([-1, 0, 6, 7, 29, 30, 400, 400, 400]))} 12:00:00",
        "stock_entry_timestamp": f"{start - timedelta(days=rng.randrange(3))}T06:00:00",
    }
    for name in rng.sample(REQUEST_FIELDS, rng.choice([0, 0, 1, 1, 2, 5])):
        edge_cases = (
            EDGE_CASE_DATES
            if "date" in name or "timestamp" in name
            else [*EDGE_CASE_NUMBERS, "x"]
        )
        request[name] = rng.choice(
            [None, f"\t{request[name]} ", rng.choice(edge_cases)]
        )
    return request


def _requests(rng: random.Random, first_id: int) -> list[dict]:
    rows = []
    for batch_id, size in enumerate(
        [1, 1, 1, 2, 2, 3, 4] * 25 + [50, 51, 100, 101], start=first_id
    ):
        batch = [_random_request(rng) for _ in range(size)]
        if size == 2 and batch[0]["drug_id"] and rng.random() < 0.6:
            batch[1] = {**batch[0], "drug_id": f" {batch[0]['drug_id']}"}
        rows += [
            {**request, "batch_id": batch_id, "record_index": index}
            for index, request in enumerate(batch)
        ]
    received_at = datetime(2024, 1, 1, 23, 30)
    return [
        {**row, "request_id": first_id + index, "received_at": received_at}
        for index, row in enumerate(rows)
    ]


def _random_payloads(rng: random.Random) -> list[dict]:
    def make_json_record() -> dict:
        request = _random_request(rng)
        if rng.random() < 0.5:
            del request["start_date"]
        if rng.random() < 0.5:
            request.update(
                available_stock=rng.randrange(500),
                price_per_unit=rng.randrange(9000) / 100,
            )
        return {SOURCE_NAMES[name]: value for name, value in request.items()}

    bodies = list(EDGE_CASE_BODIES)
    for _ in range(60):
        records = [make_json_record() for _ in range(rng.randrange(1, 5))]
        payload = rng.choice(
            [
                records[0],
                records,
                {"records": records},
                {"note": 1, "predictions": records},
            ]
        )
        bodies.append(
            json.dumps(
                payload, indent=rng.choice([None, 2]), ensure_ascii=rng.random() < 0.5
            )
        )
    received_at = datetime(2024, 1, 1)
    rows = [
        {"payload_id": index, "received_at": received_at, "body": body}
        for index, body in enumerate(bodies)
    ]
    return rows + rng.sample(rows, 20)


def _random_market_requests(rng: random.Random) -> list[dict]:
    categories = [
        "Paracetamol_Group",
        "Respiratory_Drugs",
        "Anti_Inflammatory",
        "paracetamol_group",
        "General",
        None,
    ]
    return [
        {
            "request_id": index,
            "received_at": datetime(2024, 1, 1),
            **{
                name: rng.choice([*TEXTS[name], None])
                for name in ("province", "population_density", "income_level")
            },
            "drug_categories": rng.choice(
                [None, rng.choices(categories, k=rng.randrange(6))]
            ),
        }
        for index in range(400)
    ]
