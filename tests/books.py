"""Small books of business used as test data. All names and figures are synthetic."""

import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from flightbook.functions.labels import UNATTRIBUTED
from flightbook.plans.model import MetricModel
from flightbook.sources.schemas import SCHEMAS

_STRING_LIST_TYPE = pa.list_(pa.string())
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "decimal(18,4)": pa.decimal128(18, 4),
    "array<string>": _STRING_LIST_TYPE,
    SCHEMAS["metric_plans"]["filters"]: pa.list_(
        pa.struct({"dimension": pa.string(), "allowed": _STRING_LIST_TYPE})
    ),
}


def _cast_value(value, dtype):
    if not isinstance(value, str) or dtype == "string":
        return value
    if dtype == "timestamp":
        return datetime.fromisoformat(value).replace(tzinfo=UTC)
    return date.fromisoformat(value) if dtype == "date" else Decimal(value)


def table(name, rows):
    """Build an input table in Arrow. Dates, timestamps and decimals may be given as strings."""
    return pa.table(
        {
            column: pa.array(
                [_cast_value(row[index], dtype) for row in rows], _ARROW_TYPES[dtype]
            )
            for index, (column, dtype) in enumerate(SCHEMAS[name].items())
        }
    )


def write(folder, tables):
    """Write all input tables to a folder as Parquet. Omitted tables are written empty."""
    Path(folder).mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(table(name, tables.get(name, [])), f"{folder}/{name}.parquet")
    return str(folder)


def make_clean_book():
    """Build a book that passes every data test, with one flat-fee and one CPM contract in June."""
    june_dates = [f"2026-06-{day:02d}" for day in range(1, 31)]
    return {
        "advertisers": [("A1", "Larch", "A1"), ("A2", "Larch Kids", "A1")],
        "campaigns": [
            ("C1", "A2", "Summer", "US", "America/Detroit", "2026-06-01", "2026-07-31")
        ],
        "line_items": [
            ("FEE", "C1", "FLAT_FEE", "25000", None, "10", "2026-06-01", "2026-06-30"),
            ("CPM", "C1", "CPM", "9.5", 2_000_000, None, "2026-06-01", "2026-07-31"),
        ],
        "delivery_daily": [
            *(("FEE", day, 1000, 5, "2.00", "2026-06") for day in june_dates),
            *[("CPM", "2026-06-15", 804_627, 900, "3000.00", "2026-06")] * 2,
        ],
        "billing_adjustments": [("C1", "2026-06", "-500.00", "make-good")],
    }


def _make_accounts():
    names = [
        "Larch",
        "Larch",
        " larch\t",
        "LARCH  co",
        "larch co",
        "Ärla",
        "äRLA",
        None,
        " ",
    ]
    brands = [
        (f"B{n}", name, f"B{n}") for n, name in enumerate([*names, "ALL", UNATTRIBUTED])
    ]
    chain = [(f"D{n}", f"Deep {n}", f"D{n + 1}" if n < 20 else "B0") for n in range(21)]
    cycle = [(f"O{n}", f"Loop {n}", f"O{(n + 1) % 5}") for n in range(5)]
    others = [
        ("T1", "Tail", "O2"),
        ("T2", None, "T1"),
        ("X1", "Lost", "X9"),
        ("X2", "Gone", "X9"),
    ]
    return [*brands, *chain, *cycle, *others, ("S1", "Sub", "B3"), ("S2", "Lost", "X1")]


# Synthetic CSV exports with deliberately malformed records.
_EXPORT_FILES = {
    ("advertisers", "accounts é 1%+.csv"): [
        "any,header",
        'A1,"Larch, ""the"" firm ",A1',
        'A1,"Larch, ""the"" firm ",A1',
        "advertiser_id,advertiser_name,parent_advertiser_id",
        'A2,"",A1',
        "A3,one,A1",
        "A3,two,A1",
        ",no id,A1",
        r"A4,back\slash\,A4",
        'A5,"""",',
        'A6,in"side,A1',
        'A7,"closed" early,A1',
        'A8,"never closed,A1',
        "A9,carriage\rreturn,A1",
        'A10,"line\nfeed",A1',
        "A11,trailing,A1\r",
        f'A12,"{"long "" text, " * 3000}",A1',
        "   ",
        "",
        None,
        ",,",
        ",,,",
    ],
    ("campaigns", "nested/campaigns.csv"): [
        None,
        "C1,A2,Spring,US,America/Detroit, 2026-04-01 ,2026-06-30",
        'C2,A3,"Old",us,,"0001-01-01",9999-12-31',
        "C3,A1,Leap,US,,2026-02-29,nonsense",
        "C4,A1,Short,US,,2026-4-1,",
        "C5,A1,Zero,US,,0000-01-01,",
        "C6,A1,Time,US,,,2026-04-01T00:00",
        "C7,A1,Blank,US,, ,",
        "C8,,Nobody's,US,,,",
    ],
    ("line_items", ""): [
        "header",
        "L1,C1,CPM,6.85,296000.0,8.0,2026-04-01,2026-06-30",
        'L2,C1,FLAT_FEE," 1000.00005 ",,0.12344,2026-04-10,2026-05-31',
        "L3,C2,CPM,-0.00005,2.5,,2026-04-01,",
        "L4,C2,CPM,1,-2.5,,,",
        "L4,C2,CPM,2,-2.5,,,",
        "L5,C2,CPM,1e3,1,,,",
        "L6,C2,CPM,.5,5.,,,",
        "L7,C2,CPM,+5,1,,,",
        "L8,C2,CPM,99999999999999.99995,1,,,",
        "L9,C2,CPM,1,9223372036854775807.5,,,",
        "L10,C2,CPM,,9223372036854775807.4,,,",
        "L11,C2,CPM,\t1,1,,,",
        "L12,C2,CPM,1,١٢,,bad,",
    ],
    ("delivery_daily", "delivery_1.csv"): [
        "line_item_id,event_date_local,impressions,clicks,media_cost_usd,billing_month",
        *["L1,2026-04-02,1000,3,2.505,2026-04"] * 2,
        'L1,2026-04-03,"1,250",3,2.50,2026-04',
        "L2,2026-04-11,-16.0,40,-2.505,5/2026",
        "L1,,5,1,1,",
    ],
    ("delivery_daily", "delivery_2.csv"): [
        "h",
        "L4,2026-05-01,7,,,",
        ",2026-05-01,7,n/a,,",
    ],
    ("delivery_daily", "delivery_3.csv"): [
        "h",
        ",2026-05-01,7,1,1,",
        "L1,2026-05-01,7\n,1,1,",
    ],
    ("billing_adjustments", "adjustments.csv"): [
        "h",
        *['C1,2026-04,-0.5,"credit, late"'] * 2,
        "C1,2026-04,,no amount",
        "C9,April,000120,",
        "C1,2026-04,1234567890123456789012,too big",
    ],
    ("Advertisers", "ignored.csv"): ["h", "A1,x,A1"],
}


def _make_saved_plans(choice, sample):
    model = MetricModel.load()
    values = {
        "market": ["US", "us", "ALL", None],
        "brand": ["Larch", UNATTRIBUTED, "O'Nobody ${x} \\"],
        "pricing_model": ["CPM", "FLAT_FEE"],
        "month": ["2026-05", "2026-06", "2026-06-30", "2026-06\n"],
        "day": ["2026-06-01", "2026-05-02"],
        "reason": ["credit", None],
        None: ["x"],
    }
    plans = []
    for plan_id in range(16):
        measures = sample([*model.measures, "unknown", None], choice([1, 2, 3, 4]))
        filters = [
            {
                "dimension": name,
                "allowed": sample(values[name], choice([0, 1, len(values[name])])),
            }
            for name in (choice(list(values)) for _ in range(choice([0, 0, 1, 3])))
        ]
        plans.append(
            (
                plan_id,
                None,
                measures,
                sample([*model.dimensions, None], choice([0, 1, 2, 3])) or None,
                filters or None,
                choice([None, [], ["2026-05", "2026-06"], ["June"]]),
                choice([True, False, None]),
                choice([*measures, ""]),
                choice([True, False, None]),
                choice([None, 0, -1, 3, 8]),
            )
        )
    unknown_filter = [{"dimension": "device", "allowed": ["phone"]}, None]
    return [
        *plans,
        (-1, "Spend by billing month", ["clicks"], ["region"], *[None] * 6),
        (2**40, "Top 3 brands by spend", ["clicks"], [], unknown_filter, *[None] * 5),
    ]


def make_dirty_book(seed=1):
    """Build a book with frequent nulls, duplicates, ties, cycles and orphaned foreign keys."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_date(null_rate=0.1):
        regular = date(2026, 3, 1) + timedelta(rng.randrange(150))
        boundary = choice(
            [date(2026, 3, 8), date(2026, 4, 5), date(2026, 6, 1), date(2026, 6, 30)]
        )
        return (
            None
            if rng.random() < null_rate
            else choice([regular, regular, regular, boundary])
        )

    def random_timestamp():
        offset = timedelta(days=choice([0, 1, 2, 9]), minutes=choice([0, 0, 45, 1439]))
        return (
            datetime(2026, 7, 15, tzinfo=UTC)
            + offset
            + timedelta(microseconds=choice([0, 0, 1]))
        )

    accounts = _make_accounts()
    advertiser_ids = [row[0] for row in accounts[:11]] + [
        "S1",
        "D3",
        "D20",
        "T2",
        "O1",
        "X1",
        "?",
    ]
    timezones = [
        "America/Detroit",
        "Australia/Lord_Howe",
        "America/Santiago",
        "Asia/Kolkata",
    ]
    campaigns = [
        (
            f"C{n}",
            advertiser_ids[n % len(advertiser_ids)],
            choice(["Spring", "spring ", "Launch", None]),
            choice(["US", "EMEA", "APAC", "us", "ALL", None]),
            choice([*timezones, "UTC", "america/detroit", "Mars/Base", None]),
            random_date(),
            random_date(),
        )
        for n in range(24)
    ]
    campaign_ids = [campaign[0] for campaign in campaigns] + ["C?"]

    def make_line_item(line_item_id):
        return (
            line_item_id,
            choice([*campaign_ids, None]),
            choice(["CPM"] * 6 + ["FLAT_FEE"] * 3 + ["cpm", None]),
            choice(["0.0005", "12.3455", "7.5", "25000", "1000.0049", "0", "-3", None]),
            choice([0, 1, 1000, 1000, 99_999, 5_000_000_005, -10, None]),
            choice([None, None, "0", "0.0825", "1", "1.0001", "12", "150", "-0.1"]),
            *choice(
                [
                    (random_date(), random_date()),
                    (random_date(), random_date()),
                    (date(2026, 3, 1), random_date()),
                    (random_date(),) * 2,
                ]
            ),
        )

    def make_delivery(line_item_id, event_date):
        return (
            line_item_id,
            event_date,
            choice([None, 0, 1, -1, 333, 1001, 1001, 1200, -450, 90_001]),
            choice([None, 0, 1, 7, 7, -1, 2000]),
            choice([None, "0.00", "0.01", "12.35", "-4.10"]),
            choice(
                [f"{event_date:%Y-%m}"] * 4
                + ["2026-05", "2026-13", "5/2026", "2026-05\n", None]
            ),
        )

    line_items = [make_line_item(f"L{n}") for n in range(90)]
    line_items.append(
        ("L0-days", "C1", "FLAT_FEE", "10", 10, None, "2026-06-02", "2026-06-01")
    )
    delivered_ids = [f"L{n}" for n in range(10, 96)] + ["L0-days", "l10"] + ["L11"] * 30
    delivery = [
        make_delivery(choice(delivered_ids), random_date(0)) for _ in range(2000)
    ]
    feed = [
        (
            n,
            random_timestamp(),
            *choice(
                [
                    row,
                    make_delivery(*row[:2]),
                    make_delivery(choice(delivered_ids[78:]), random_date(0)),
                ]
            ),
        )
        for n, row in enumerate(rng.choices(delivery[:80], k=400))
    ]
    updates = [
        (n, random_timestamp(), *make_line_item(f"L{rng.randrange(80, 100)}"))
        for n in range(30)
    ]
    adjustments = [
        (
            choice(campaign_ids),
            choice(["2026-01", "2026-04", "2026-06", "2026-06-01"]),
            choice(["-0.50", "120.00", "0.00", "-99999.99"]),
            choice(["credit", "Credit ", "ALL", "", None]),
        )
        for _ in range(60)
    ]
    return {
        "advertisers": accounts,
        "campaigns": campaigns,
        "line_items": line_items,
        "delivery_daily": delivery + delivery[:150] + delivery[:10],
        "billing_adjustments": adjustments + adjustments[:5],
        "delivery_feed": feed + feed[:40],
        "line_item_updates": updates + updates[:5],
        "extract_lines": [
            ("no header.csv", 7, "advertisers", "A20,After a gap,A1"),
            *(
                (file_name, line_number, entity, line)
                for (entity, file_name), lines in _EXPORT_FILES.items()
                for line_number, line in enumerate(lines, 1)
            ),
        ],
        "metric_plans": _make_saved_plans(choice, rng.sample),
        "analyst_questions": [
            (1, None),
            (2, "Clicks by timezone"),
            (3, "Clicks outside APAC"),
        ],
    }


def make_patterned_book(num_flights=400):
    """Build flights with learnable patterns, plus duplicates, nulls, spikes and corrections.

    Each flight follows one of four pacing curves, delivers either all or two thirds of its
    contract, and has its own click rate. A few evenly paced flights simulate a data entry error,
    with contracted impressions 100 times too low.
    """
    rng = random.Random(6)
    tables = make_clean_book()
    for i in range(num_flights):
        line_item, days = f"P{i}", rng.randint(40, 120)
        start = date(2025, 9, 1) + timedelta(rng.randrange(265))
        end = start + timedelta(days - 1)
        contracted = days * (10_000 if i % 40 else 100)
        campaign = rng.choice(["C1", "C9", None])
        tables["line_items"].append(
            (line_item, campaign, "CPM", "8", contracted, None, start, end)
        )
        delivery_ratio = rng.choice([1, 1, 0.66])
        click_rate = rng.uniform(0.001, 0.02)
        for day in range(days):
            t = (day + 0.5) / days
            curve = (1, 0.2 + 1.6 * t, 1.8 - 1.6 * t, 6 * t * (1 - t))[i % 4]
            impressions = round(10_000 * delivery_ratio * curve * rng.uniform(0.9, 1.1))
            clicks = round(impressions * click_rate)
            impressions = rng.choice(
                [impressions] * 300 + [None, -impressions, 4 * impressions]
            )
            row = (line_item, start + timedelta(day), impressions, clicks, "1", None)
            tables["delivery_daily"] += [row] * rng.choice([1] * 30 + [2])
    return tables
