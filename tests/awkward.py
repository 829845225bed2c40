"""Seeded generator for a small dataset full of edge cases that are rare in real extracts.

All names and texts are synthetic. The data includes boundary values for every threshold, frequent ties and nulls,
duplicate rows, cyclic parent links, and a skewed account that holds a third of every feed.
"""

import random
from datetime import date, datetime, timedelta, timezone

from arrbook.sources.schemas import SCHEMAS

SKEWED_ACCOUNT = "A00"

_ACCOUNT_IDS = [f"A{number:02}" for number in range(60)]
_UNKNOWN_ACCOUNT_IDS = ["a00", "A00 ", "Z99"]
_MONTHS = [f"{year}-{month:02}" for year in (2024, 2025) for month in range(1, 13)][:19]
_REGIONS = ["North", "North", "north", "North ", "Süd", "a|b", None]
_SEGMENTS = ["large", "large", "small", "SMALL", None]
_CHANNELS = ["ads", "ads", "partner", None]
_NAMES = [
    'Comma, "Quote" & Co',
    " padded ",
    "two\nlines",
    "cr\r\nlf",
    "back\\slash\\",
    "<b>😀</b>",
    "",
    None,
]
_FEATURES = [
    ("view", "core", True),
    ("edit", "core", True),
    ("sync", "links", True),
    ("tidy", "ops", False),
]
_MEASURE_VALUES = {
    "arr_usd": [
        "0",
        "0",
        "1200",
        "1200",
        "1200",
        "1248",
        "2400.01",
        "99.99",
        "-50",
        None,
    ],
    "active_flag": [1, 1, 1, 1, 1, 1, 1, 0, None, 2],
    "seats_purchased": [0, 20, 20, 20, 32, 20_000, None],
    "active_seats": [0, 1, 8, 9, 10, 11, 25, 8_999, 10_999, None],
    "feature_adoption_pct": ["0.3999", "0.4", "0.8", "0.8", "1", "55", "-0.1", None],
    "support_tickets": [0, 1, 1, 7, 8, None],
    "csat_score": ["71.99", "72", "90", "90", "60.25", None],
    "renewal_due_in_days": [-1, 0, 30, 31, 60, 61, 90, 91, 180, 181, None],
}
_JUNE_START = datetime(2025, 6, 1, tzinfo=timezone.utc)
_ONE_MICROSECOND = timedelta(microseconds=1)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate the records for every source table, keyed by table name."""
    rng = random.Random(seed)
    tables = {
        "raw_accounts": _accounts(rng),
        "raw_monthly_metrics": _with_duplicates(rng, _metrics(rng)),
        "raw_invoices": _with_duplicates(rng, _generate_invoices(rng)),
        "raw_marketing_spend": _with_duplicates(rng, _generate_spend(rng)),
    }
    return {
        **tables,
        "raw_extract_lines": _generate_extract_lines(rng, tables),
        "raw_metric_changes": _with_duplicates(rng, _generate_metric_changes(rng)),
        "raw_account_changes": _with_duplicates(rng, _generate_account_changes(rng)),
        "raw_account_links": _generate_links(rng),
        "raw_support_tickets": _with_duplicates(rng, _generate_tickets(rng)),
        "raw_usage_events": _with_duplicates(rng, _generate_events(rng)),
        "product_features": [
            dict(zip(("feature_code", "product_area", "is_key"), row))
            for row in _FEATURES
        ],
    }


def _with_duplicates(rng: random.Random, records: list[dict]) -> list[dict]:
    all_records = records + rng.choices(records, k=len(records) // 5)
    rng.shuffle(all_records)
    return all_records


def _random_account_id(rng: random.Random, *extra_ids: None) -> str | None:
    return (
        SKEWED_ACCOUNT
        if rng.random() < 1 / 3
        else rng.choice([*_ACCOUNT_IDS, *_UNKNOWN_ACCOUNT_IDS, *extra_ids])
    )


def _random_measures(rng: random.Random) -> dict:
    return {name: rng.choice(values) for name, values in _MEASURE_VALUES.items()}


def _accounts(rng: random.Random) -> list[dict]:
    signup_dates = [
        "2022-12-31",
        "2024-01-01",
        "2024-01-31",
        "2024-02-29",
        "2024-04-15",
        "2025-07-01",
        None,
    ]
    return [
        {
            "account_id": account_id,
            "account_name": rng.choice(_NAMES),
            "region": rng.choice(_REGIONS),
            "segment": rng.choice(_SEGMENTS),
            "acquisition_channel": rng.choice(_CHANNELS),
            "signup_date": rng.choice(signup_dates),
            "initial_arr_usd": rng.choice(["1200", "1200.01", "0", "-5", None]),
        }
        for account_id in _ACCOUNT_IDS
    ]


def _metrics(rng: random.Random) -> list[dict]:
    return [
        {"account_id": account_id, "metric_month": month, **_random_measures(rng)}
        for account_id in [*_ACCOUNT_IDS[:-4], *_UNKNOWN_ACCOUNT_IDS]
        for month in _MONTHS
        + (["2025-08"] if account_id in _UNKNOWN_ACCOUNT_IDS else [])
        if rng.random() < 0.85
    ]


def _generate_invoices(rng: random.Random) -> list[dict]:
    dates = [
        date(2024, 1, 1) + timedelta(days)
        for days in (0, 0, 1, 30, 31, 59, 60, 200, 364, 365, 366, 560)
    ]
    return [
        {
            "invoice_id": f"I{invoice_number}",
            "account_id": _random_account_id(rng, None),
            "invoice_date": rng.choice([*dates, None]),
            "amount_usd": rng.choice(
                ["100", "104", "104.01", "96", "95.99", "0", "-100", None]
            ),
            "discount_pct": rng.choice(["0", "0.0001", "0.25", None]),
            "days_to_pay": rng.choice(
                [-40, 0, 1, 29, 30, 31, 200, 2_147_483_647, None]
            ),
        }
        for invoice_number in range(600)
    ]


def _generate_spend(rng: random.Random) -> list[dict]:
    return [
        {
            "spend_month": rng.choice(_MONTHS[:5]),
            "region": rng.choice(_REGIONS),
            "channel": rng.choice([*_CHANNELS, "fairs"]),
            "spend_usd": rng.choice(["100", "100.01", "0", "-100", None]),
            "leads_generated": rng.choice([0, 5, None]),
            "sql_generated": rng.choice([0, 6, None]),
        }
        for _ in range(160)
    ]


def _generate_change_metadata(
    rng: random.Random, change_id: int, changed_at: datetime
) -> dict:
    received_at = changed_at + timedelta(days=rng.choice([0, 0, 3, 400]))
    return {
        "change_id": change_id,
        "changed_at": changed_at,
        "received_at": received_at,
    }


def _generate_metric_changes(rng: random.Random) -> list[dict]:
    return [
        {
            **_generate_change_metadata(
                rng, change_id, _JUNE_START + timedelta(days=rng.randrange(4))
            ),
            "is_deleted": rng.random() < 0.3,
            "account_id": _random_account_id(rng),
            "metric_month": rng.choice(
                ["2023-12", "2024-01", "2024-09", "2025-06", "2025-07", "2025-08"]
            ),
            **_random_measures(rng),
        }
        for change_id in range(300)
    ]


def _generate_account_changes(rng: random.Random) -> list[dict]:
    timestamps = [
        _JUNE_START + timedelta(days) - n * _ONE_MICROSECOND
        for days in range(-270, 270, 30)
        for n in range(3)
    ]
    return [
        {
            **_generate_change_metadata(rng, change_id, rng.choice(timestamps)),
            "account_id": _random_account_id(rng),
            "account_name": "Renamed",
            "region": rng.choice(["North"] * 6 + ["West", None]),
            "segment": rng.choice(["large"] * 6 + [None]),
            "owner_id": rng.choice([1] * 6 + [2, None]),
        }
        for change_id in range(240)
    ]


def _generate_links(rng: random.Random) -> list[dict]:
    account_ids = [*_ACCOUNT_IDS, *_UNKNOWN_ACCOUNT_IDS]
    parents = {
        account_id: rng.choice([*account_ids, None])
        for account_id in rng.sample(account_ids, 52)
    }
    parents.update(
        {"A10": "A10", "A01": "A21", "A20": "A21", "A21": "A22", "A22": "A20"}
    )
    return [
        {"account_id": account_id, "parent_account_id": parent_id}
        for account_id, parent_id in parents.items()
    ]


def _generate_tickets(rng: random.Random) -> list[dict]:
    tickets = []
    for ticket_id in range(300):
        opened_at = (
            _JUNE_START
            + timedelta(days=rng.choice([-31, 0, 0, 9, 30, 61]))
            - rng.randrange(2) * _ONE_MICROSECOND
        )
        close_times = [
            opened_at + timedelta(hours=hours) for hours in (-1, 0, 1, 1, 50)
        ]
        tickets.append(
            {
                "ticket_id": ticket_id,
                "account_id": _random_account_id(rng, None),
                "opened_at": opened_at,
                "closed_at": rng.choice([None, *close_times]),
                "theme": rng.choice(["billing", "Billing", "access", None]),
                "csat_score": rng.choice(["20.01", "80", None]),
                "body": rng.choice(
                    [
                        "The tax line is wrong.",
                        "LOGIN CODE expired",
                        "こんにちは",
                        " ",
                        "",
                        None,
                    ]
                ),
            }
        )
    return tickets


def _generate_events(rng: random.Random) -> list[dict]:
    events = []
    for event_id in range(900):
        event_at = _JUNE_START + timedelta(
            days=rng.choice([-31, 0, 0, 61]), minutes=15 * rng.randrange(-20, 20)
        )
        delay = (
            timedelta(hours=rng.choice([-1, 0, 24, 300]))
            + rng.randrange(2) * _ONE_MICROSECOND
        )
        events.append(
            {
                "event_id": event_id,
                "account_id": _random_account_id(rng),
                "user_id": rng.choice([1, 1, 2, 3, None]),
                "feature_code": rng.choice(
                    ["view", "edit", "sync", "tidy", "View", "gone", None]
                ),
                "event_at": event_at + rng.choice([0, 0, 1]) * _ONE_MICROSECOND,
                "received_at": event_at + delay,
            }
        )
    return events


def _generate_extract_lines(
    rng: random.Random, tables: dict[str, list[dict]]
) -> list[dict]:
    """Serialize the four extracts as CSV lines, deliberately corrupting about a fifth of them."""
    corrupt_values = [
        "",
        '""',
        " 1",
        "1e3",
        "+1",
        "1.",
        "1.00001",
        "٣",
        "2024-13",
        "2023-02-29",
        "9" * 20,
        "7",
    ]
    lines = []
    for table_name, records in tables.items():
        columns = SCHEMAS[table_name].names
        csv_lines = [",".join(columns), "", None, ",".join(columns)]
        for record in records:
            fields = [
                _format_csv_field(record[column], always_quote=rng.random() < 0.1)
                for column in columns
            ]
            if rng.random() < 0.2:
                fields[rng.randrange(len(fields))] = rng.choice(
                    [*corrupt_values, "x,y", '"open', 'a"b', '"a"b']
                )
            csv_lines.append(",".join(fields))
        lines += [
            {
                "source_table": table_name,
                "file_name": f"{table_name}.csv",
                "line_no": line_no,
                "line_text": text,
            }
            for line_no, text in enumerate(csv_lines, start=1)
        ]
    return [{"line_id": line_id, **line} for line_id, line in enumerate(lines)]


def _format_csv_field(value: object, always_quote: bool) -> str:
    text = "" if value is None else " ".join(str(value).splitlines())
    return (
        '"' + text.replace('"', '""') + '"'
        if always_quote or "," in text or '"' in text
        else text
    )
