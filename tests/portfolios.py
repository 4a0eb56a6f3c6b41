"""Input tables for tests. All accounts, names, readings and bills are synthetic."""

import random
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from wattfold.sources.schemas import MONEY, SCHEMAS

Tables = dict[str, list[dict]]

MAY, LAST_MAY = date(2014, 5, 1), date(2013, 5, 1)

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    MONEY: pa.decimal128(19, 4),
}

EDGE_CASE_NAMES = [
    None,
    "",
    " padded ",
    'say "hi", ok',
    "two\nlines",
    "cr\r\nlf",
    "back\\slash",
    "#1",
    "Öl",
    "😀",
    "～",
]


def write_table(path: Path, table: str, rows: list[dict]) -> None:
    """Write one Parquet file with a table's schema; columns that a row omits are null."""
    columns = {}
    for name, data_type in SCHEMAS[table].items():
        values = [row.get(name) for row in rows]
        if data_type == MONEY:
            values = [
                None if value is None else Decimal(str(value)) for value in values
            ]
        columns[name] = pa.array(values, ARROW_TYPES[data_type])
    pq.write_table(pa.table(columns), path)


def write_tables(folder: Path, tables: Tables) -> str:
    """Write all input tables; any missing from ``tables`` are written empty."""
    for table in SCHEMAS:
        write_table(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def make_rows(table: str, *rows: tuple) -> list[dict]:
    """Build row dicts from tuples given in the table's column order."""
    return [dict(zip(SCHEMAS[table], row)) for row in rows]


def make_account(account_id: str, **overrides) -> dict:
    """Build an active account for a utility with day-ahead pricing."""
    defaults = {
        "utility_id": 2,
        "zone_id": 1,
        "voltage_level": 1,
        "service_class": "SC1",
    }
    return {
        "account_id": account_id,
        "go_live_date": date(2012, 1, 1),
        **defaults,
        **overrides,
    }


def make_reading(
    account_id: str,
    day: date,
    hour: int,
    kwh: float | None,
    meter: int = 1,
    delay: float = 1,
) -> dict:
    """Build a meter reading received ``delay`` days after the start of ``day``."""
    received_at = datetime.combine(day, time()) + timedelta(delay)
    return make_rows(
        "meter_readings", (account_id, meter, day, hour, kwh, received_at)
    )[0]


def make_worked_example() -> Tables:
    """Build a portfolio of three accounts with two hours of usage each, small enough to settle by hand."""
    utility_zones = {"A1": (1, 1), "A2": (2, 1), "A3": (3, 2)}
    usage = {"A1": (1000, 2000), "A2": (500, 1500), "A3": (400, 600)}
    peak_fields = (MAY, date(2015, 4, 30), date(2013, 7, 15), 17)
    accounts = [
        make_account(id_, account_name=f"Site {id_}", utility_id=u, zone_id=z)
        for id_, (u, z) in utility_zones.items()
    ]
    accounts[2]["go_live_date"] = MAY
    return {
        "accounts": accounts,
        "meter_readings": [
            make_reading(id_, MAY, hour, usage[id_][hour - 1])
            for id_ in usage
            for hour in (1, 2)
        ]
        + [
            make_reading("A1", LAST_MAY, 1, 3000),
            make_reading("A2", LAST_MAY, 1, 1000),
        ],
        "peaks": make_rows(
            "peaks",
            ("A1", *peak_fields, 10, 1),
            ("A2", *peak_fields, 30, 1),
            ("A3", *peak_fields, 20, 1),
        ),
        "comparison_values": make_rows(
            "comparison_values",
            *((id_, MAY, 1, 50) for id_ in utility_zones),
            ("A3", LAST_MAY, 1000, 50),
        ),
        "account_factors": make_rows("account_factors", ("A1", MAY, 1.02, 0.02)),
        "utility_monthly_rates": make_rows(
            "utility_monthly_rates",
            *(
                (u, MAY, 0.002, 0.001, 0.003, 5, 0.01 if u == 1 else None)
                for u in (1, 2, 3)
            ),
        ),
        "utility_hourly_rates": make_rows(
            "utility_hourly_rates",
            (1, 1, 1, "SC1", MAY, 1, 40, 0.01, 0.001),
            (1, 1, 1, "SC1", MAY, 2, 50, 0.01, 0.001),
        ),
        "loss_factors": make_rows(
            "loss_factors",
            *((u, 1, MAY, "standard", "SC1", 1.05, None) for u in (1, 2, 3)),
            *((u, 1, MAY, "voltage", None, None, 4.0) for u in (2, 3)),
        ),
        "day_ahead_prices": make_rows(
            "day_ahead_prices", *((z, MAY, h, 30 * h) for z in (1, 2) for h in (1, 2))
        ),
        "subzone_prices": make_rows(
            "subzone_prices",
            *(
                (u, u, z, "NYISO main", MAY, *price, 0.2)
                for u, z in utility_zones.values()
                for price in ((1, 32), (2, 58))
            ),
        ),
        "zones": make_rows("zones", (1, "West"), (2, "East")),
        "market_bills": make_rows(
            "market_bills",
            ("I", MAY, "energy", 1, 400),
            ("I", MAY, "energy", 2, 100),
            ("I", MAY, "pool", None, None, 50, 10, 200, 80),
            ("4Month", MAY, "energy", 1, 300),
            ("4Month", MAY, "energy", 2, 60),
            ("4Month", MAY, "pool", None, None, 60, 20, 240, 90),
        ),
    }


def generate_edge_case_portfolio(seed: int = 1) -> Tables:
    """Generate random tables with frequent nulls, duplicates, corrections and missing rows.

    The data is skewed: one account has many meters and over a third of the readings, one of which is
    duplicated hundreds of times. The dates span month, year and capability year boundaries.
    """
    rng = random.Random(seed)

    def maybe_null(value, null_rate=0.06):
        return None if rng.random() < null_rate else value

    def drop_random(items, drop_rate=0.06):
        return [item for item in items if rng.random() >= drop_rate]

    def draw_amount(low, high, decimals=6):
        return maybe_null(round(rng.uniform(low, high), decimals))

    start_dates = [
        date(2013, 4, 30),
        date(2013, 12, 31),
        date(2014, 3, 7),
        date(2014, 4, 30),
        date(2014, 5, 14),
    ]
    days = [
        start + timedelta(n)
        for start in [*start_dates, date(2014, 5, 24), date(2014, 5, 31)]
        for n in (0, 1)
    ]
    months = sorted({day.replace(day=1) for day in days})
    hours = [*range(0, 10), 23, 24, 25]
    utilities = [1, 2, 3, 4]
    zones = [1, 2, 3, 4]
    voltages = [1, 2]
    classes = ["SC1", "SC2"]
    ids = [
        "big",
        " 007",
        "007",
        "7",
        "Ab",
        "aB",
        "é",
        "～",
        "😀",
        *(f"{n:03}-{n % 7}" for n in range(61)),
    ]
    accounts = [
        make_account(
            id_,
            account_name=rng.choice(EDGE_CASE_NAMES),
            agency_code=rng.choice([None, "AG1", "ag1", "AG2 "]),
            utility_id=maybe_null(rng.choice([*utilities * 3, 5]), 0.03),
            zone_id=maybe_null(rng.choice([1, 1, 2, 2, *zones]), 0.03),
            voltage_level=maybe_null(rng.choice(voltages)),
            service_class=maybe_null(rng.choice([*classes * 4, "sc1"])),
            go_live_date=maybe_null(
                rng.choice(
                    [date(2010, 1, 1)] * 20
                    + days
                    + [date(2013, 5, 31), date(2013, 6, 1)]
                )
            ),
            cancel_date=maybe_null(rng.choice(days), 0.75),
        )
        for id_ in ids[1:]
    ] + [make_account("big")]

    meters = [("big", 1000 + n) for n in range(35)] + [
        (id_, rng.randrange(90)) for id_ in [*ids, "unknown", "ab"]
    ]
    readings = []
    for (id_, meter), day in drop_random(product(meters, days), 0.15):
        stuck_kwh = maybe_null(rng.choice([0.0, 12.5]), 0.9)
        for hour in drop_random(hours, 0.12) + drop_random([-1, 65], 0.98):
            kwh = (
                stuck_kwh
                if stuck_kwh is not None
                else draw_amount(-3, 5000 if rng.random() < 0.01 else 60, 3)
            )
            readings.append(
                make_reading(
                    id_, day, hour, kwh, meter, rng.choice([1.1] * 9 + [3.5, 40])
                )
            )
    for row in drop_random(readings, 0.92):
        correction = {"usage_kwh": rng.choice([row["usage_kwh"], None, 7.25])}
        readings.append(
            row
            | correction
            | {"received_at": row["received_at"] + timedelta(rng.choice([0, 9]))}
        )
    readings += [
        make_reading("big", MAY, 5, 3.5, meter=1000, delay=1 + n % 3)
        for n in range(900)
    ]
    rng.shuffle(readings)

    peaks = [
        (
            id_,
            date(year, 5, 1 if rng.random() < 0.95 else 2),
            date(year + 1, 4, 30),
            None,
            17,
            draw_amount(0, 70),
            year,
        )
        for id_, year in drop_random(
            product([*ids, *ids[:9], "unknown"], [2012, 2013, 2014])
        )
    ]
    loss_factors = []
    for key in product([*utilities, 5], voltages, months[:-1]):
        default_factor = draw_amount(1, 1.1)
        loss_factors += drop_random(
            (*key, "standard", name, default_factor if rng.random() < 0.9 else 1.2)
            for name in classes
        )
        loss_factors += [(*key, "voltage", None, None, draw_amount(1, 5))] * rng.choice(
            [0, 1, 1, 1, 1, 2]
        )
    subzones = [
        (u, z, rng.choice(descriptions))
        for u, z in product(utilities, zones)
        for descriptions in (
            ["NYISO a", "nyiso b"],
            [None, " NYISO", "not NYISO", "NyIsO"],
        )
    ]
    bills = []
    for month, names in product(
        months[:-1], (["I", "i"], ["4Month", "4MONTH"], ["Final"])
    ):
        bills += [
            (rng.choice(names), month, "energy", z, draw_amount(-200, 4000, 4))
            for z in drop_random([1, 2, 3, 9])
        ]
        bills += drop_random(
            [
                (
                    rng.choice(names),
                    month,
                    "pool",
                    None,
                    None,
                    *(draw_amount(-90, 900, 2) for _ in range(4)),
                )
            ]
        )

    return {
        "accounts": accounts,
        "meter_readings": readings,
        "peaks": make_rows("peaks", *peaks, *drop_random(peaks, 0.9)),
        "comparison_values": make_rows(
            "comparison_values",
            *(
                (*key, draw_amount(-50, 900), draw_amount(-9, 300, 4))
                for key in drop_random(product([*ids, "unknown"], months))
            ),
        ),
        "account_factors": make_rows(
            "account_factors",
            *(
                (*key, draw_amount(1, 1.05), draw_amount(0, 0.05))
                for key in drop_random(product(ids, months), 0.6)
            ),
        ),
        "utility_monthly_rates": make_rows(
            "utility_monthly_rates",
            *(
                (*key, *(draw_amount(-0.01, 0.05) for _ in range(5)))
                for key in drop_random(product([*utilities, 5], months))
            ),
        ),
        "utility_hourly_rates": make_rows(
            "utility_hourly_rates",
            *(
                (*key, draw_amount(-5, 90), draw_amount(0, 0.1), draw_amount(0, 0.01))
                for key in drop_random(
                    product([1, 2], zones, voltages, classes, days, hours)
                )
            ),
        ),
        "loss_factors": make_rows("loss_factors", *loss_factors),
        "day_ahead_prices": make_rows(
            "day_ahead_prices",
            *(
                (z, day, hour, draw_amount(-9, 90))
                for z, day in drop_random(product(zones, days), 0.15)
                for hour in drop_random(hours)
            ),
        ),
        "subzone_prices": make_rows(
            "subzone_prices",
            *(
                (
                    subzone_id,
                    *subzone,
                    day,
                    hour,
                    draw_amount(-9, 90),
                    draw_amount(-0.01, 0.02),
                )
                for (subzone_id, subzone), day, hour in drop_random(
                    product(enumerate(subzones), days, hours), 0.1
                )
            ),
        ),
        "zones": make_rows("zones", (1, "West"), (2, None), (4, "West"), (8, "")),
        "market_bills": make_rows("market_bills", *bills),
        "special_loss_records": make_rows(
            "special_loss_records",
            *(
                (
                    id_,
                    maybe_null(rng.choice(days)),
                    maybe_null(rng.choice(days), 0.3),
                    rng.choice([0, draw_amount(1, 1.1)]),
                )
                for id_ in [*ids, *ids, "unknown", *["big"] * 60]
            ),
        ),
    }
