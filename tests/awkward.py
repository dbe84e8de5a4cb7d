"""Small random tables of synthetic data that cover the edge cases the schemas allow.

Values are drawn from short lists, so ties, duplicates and collisions are common: one patient holds
a third of the rows, keys need 64 bits, SCD2 intervals overlap, and text is deliberately malformed.
"""

from __future__ import annotations

import csv
import io
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from batchstar import schemas
from batchstar.operators.scd2 import OPEN_END_DATE
from batchstar.schemas import FEED_FIELDS, Table
from tests.support import day

LARGE_ID = 2**62
PATIENTS = [7] * 10 + [-3, 0, LARGE_ID, *range(10, 27)]
NAMES = [
    None,
    "",
    " ",
    "Ann",
    "Ann",
    "Ann",
    " Ann ",
    "ann\t",
    "A nn",
    "Änn",
    "\U0001f600",
    "Ａ",
]
TEXTS = [
    "NA",
    'say "hi"',
    "a,b",
    "two\nlines",
    "cr\r\nlf",
    "back\\",
    '\\"',
    "#1",
    "a|b",
    '"',
]
HOSPITALS = [
    None,
    "",
    "  ",
    "North",
    "North",
    "North",
    " North",
    "north",
    "Nort",
    "South",
    "Süd",
]
DISEASES = [None, "", "Flu", "Flu", "Flu ", "Flue", "Gout", "Gout"]
GENDERS = [None, "M", "F", "F", " f ", "male", "", "M\t"]
AGES = [None, -1, 0, 17, 18, 40, 40, 40, 120, 121]
AMOUNTS = [
    "0",
    "-5.5",
    "0.01",
    "100",
    "100",
    "100.5",
    "110",
    "120.25",
    "130",
    "1200",
    "9000000.99",
]
COSTS = [None, None, *map(Decimal, AMOUNTS)]
NUMBER_TEXTS = [
    "41.5",
    "-0.5",
    " 7 ",
    "+7",
    "007.499",
    "1e3",
    "7.",
    ".5",
    "7\t",
    "7\n",
    "1,2",
    "٧",
]
NUMERIC_LIMIT_TEXTS = [
    "2147483647.5",
    "9223372036854775807.4",
    "9223372036854775807.5",
    "9" * 45,
]
ANCIENT_DATE_TEXTS = ["0000-01-01", "0001-01-01", "1582-10-10"]
DATE_TEXTS = ["2025-02-30", "2025-1-5", " 2025-01-05", *ANCIENT_DATE_TEXTS, "2025"]
DATE_FORMATS = ["%Y-%m-%d", "%Y-%m-%d 23:59:59", "%m/%d/%Y", "%d/%m/%Y", "%Y%m%d"]
DAYS = [
    day(offset)
    for offset in (-400, -40, -31, -30, -29, -12, -3, -2, -1, 0, 1, 2, 3, 5, 6)
]
BATCH_DATES = [day(offset) for offset in (7, 8, 10, 11, 12)]


def generate_edge_case_tables(seed: int) -> dict[Table, list]:
    rng = random.Random(seed)
    pick = rng.choice
    version_keys = [LARGE_ID + key for key in rng.sample(range(500), 90)]
    date_keys = rng.sample(range(1, 100), len(DAYS) - 2)

    def make_timestamp() -> datetime:
        return datetime(2025, 3, 30, 2, 30) + timedelta(
            microseconds=pick([0, 1, 500_000])
        )

    def make_demographics(genders: list) -> tuple:
        return pick(NAMES + TEXTS[:1]), pick(AGES), pick(genders)

    def make_skewed_demographics() -> tuple:
        common = pick(
            [("Ann", 40, "F"), ("Ann", 40, "F"), (None, None, "U"), ("", -1, "U")]
        )
        return (
            common
            if rng.random() < 0.7
            else (pick(NAMES + TEXTS), pick(AGES), pick("MFU"))
        )

    def make_raw_row() -> tuple:
        dates = [None, date(1900, 1, 1), *DAYS]
        visit = pick(HOSPITALS), pick(DISEASES), pick(dates), pick(dates), pick(COSTS)
        load_metadata = pick([None, make_timestamp(), make_timestamp()]), pick(
            [None, *BATCH_DATES[2:], day(13)]
        )
        return (
            pick([None, *PATIENTS]),
            *make_demographics(GENDERS),
            *visit,
            *load_metadata,
            pick([None, "a", "b"]),
        )

    def make_clean_row(patient_id: int, batch_date: date) -> tuple:
        admitted, discharged = (
            (pick(DAYS), pick(DAYS)) if rng.random() < 0.5 else DAYS[8:10]
        )
        visit = (
            pick(HOSPITALS),
            pick(DISEASES),
            admitted,
            discharged,
            (discharged - admitted).days,
        )
        return (
            patient_id,
            *make_skewed_demographics(),
            *visit,
            pick(COSTS),
            batch_date,
            pick([None, "a"]),
        )

    def make_patient_version(key: int) -> tuple:
        end_dates = [
            OPEN_END_DATE,
            OPEN_END_DATE,
            OPEN_END_DATE,
            *DAYS[-4:],
            *BATCH_DATES[:3],
        ]
        validity = (
            pick([*DAYS[-4:], *BATCH_DATES[:2]]),
            pick(end_dates),
            rng.random() < 0.4,
        )
        return key, pick(PATIENTS[:-3]), *make_skewed_demographics(), *validity

    def make_fact_row(key: int) -> tuple:
        dim_keys = (
            pick([1, *version_keys]),
            pick([1, 1, 1, 2, 3, 4, 5, 99]),
            pick([1, 1, 2, 3, 4, 99]),
        )
        visit_date_keys = pick([0, *date_keys]), pick([0, *date_keys])
        measures = pick(COSTS), pick([-2, 0, 1, 3, 365])
        batch_dates = [*DAYS[5:], *BATCH_DATES[:2]]
        return (
            key,
            *dim_keys,
            *visit_date_keys,
            pick(PATIENTS),
            *measures,
            pick(batch_dates),
            make_timestamp(),
        )

    def make_date_row(key: int, value: date) -> tuple:
        return (
            key,
            value,
            value.isoweekday(),
            value.month,
            (value.month + 2) // 3,
            value.year,
        )

    def make_summary_row(value: date) -> tuple:
        return (
            value,
            pick([None, 0, 0, 12]),
            pick(COSTS[1:4]),
            pick(COSTS),
            pick([None, 3]),
            None,
        )

    def make_legacy_key() -> int | None:
        return pick([None, None, None, -4, 2, 2, LARGE_ID])

    def make_legacy_patient_version() -> tuple:
        return (
            make_legacy_key(),
            pick([None, 0, -1, 7]),
            *make_demographics(GENDERS),
            pick([None, date(1900, 1, 1)]),
        )

    def make_legacy_date_row() -> tuple:
        return (
            make_legacy_key(),
            pick([None, *DAYS[:3]]),
            *[pick([None, 1, 2]) for _ in range(4)],
        )

    def make_unchecked_record() -> tuple:
        record = _generate_feed_record(rng)
        batch_index = rng.randrange(len(DATE_FORMATS))
        formats = (
            [DATE_FORMATS[batch_index]] * 30
            + DATE_FORMATS
            + ["%Y-%m-%d 24:00:00", "%d/%m/0000", "NA"]
        )
        record[6:8] = [pick(DAYS).strftime(pick(formats)) for _ in range(2)]
        return *record, day(20 + batch_index), make_timestamp()

    def add_duplicates(rows: list) -> list:
        return rows + rows[::4]

    return {
        schemas.PATIENT_FEED: add_duplicates(
            [
                (
                    *_generate_feed_record(rng),
                    pick([day(12), day(14), day(15)]),
                    make_timestamp(),
                )
                for _ in range(300)
            ]
        ),
        schemas.FEED_FILES: [
            (
                key,
                pick("abcdefghijkl") + ".csv",
                pick(BATCH_DATES[:2]),
                make_timestamp(),
                _generate_csv_content(rng),
            )
            for key in range(60)
        ],
        schemas.PATIENT_RAW: add_duplicates([make_raw_row() for _ in range(300)]),
        schemas.PATIENT_CLEAN: [
            make_clean_row(patient_id, batch_date)
            for patient_id in sorted(set(PATIENTS))
            for batch_date in BATCH_DATES
            if rng.random() < 0.8
        ],
        schemas.DIM_PATIENT: [make_patient_version(key) for key in version_keys],
        schemas.DIM_HOSPITAL: [
            *enumerate(["North", "North", None, None, ""], start=1),
            (LARGE_ID, "X"),
        ],
        schemas.DIM_DISEASE: [(1, "Flu"), (2, None), (3, ""), (4, "Flu")],
        schemas.DIM_DATE: [make_date_row(*entry) for entry in zip(date_keys, DAYS)],
        schemas.FACT_TREATMENT: [
            make_fact_row(LARGE_ID - 1000 + key) for key in rng.sample(range(2000), 400)
        ],
        schemas.DAILY_SUMMARY: [
            make_summary_row(day(offset)) for offset in range(-15, 15, 2)
        ],
        schemas.LEGACY_DIM_PATIENT: add_duplicates(
            [make_legacy_patient_version() for _ in range(80)]
        ),
        schemas.LEGACY_DIM_HOSPITAL: [
            (make_legacy_key(), pick(HOSPITALS + NAMES)) for _ in range(50)
        ],
        schemas.LEGACY_DIM_DATE: add_duplicates(
            [make_legacy_date_row() for _ in range(50)]
        ),
        schemas.UNCHECKED_FEED: add_duplicates(
            [make_unchecked_record() for _ in range(300)]
        ),
    }


def _generate_feed_record(rng: random.Random) -> list[str | None]:
    def sample_field(common_values: list, edge_cases: list) -> str | None:
        value = rng.choice(
            common_values
            if rng.random() < 0.8
            else [None, "", "n/a", " NA", *edge_cases]
        )
        return None if value is None else str(value)

    return [
        sample_field(PATIENTS, NUMBER_TEXTS + NUMERIC_LIMIT_TEXTS),
        sample_field(["Ann", "Ann", " Ann", "Bo"], NAMES + TEXTS),
        sample_field([40, 40, 41], NUMBER_TEXTS + NUMERIC_LIMIT_TEXTS + ["-1"]),
        sample_field(["F"], GENDERS),
        sample_field(HOSPITALS, TEXTS),
        sample_field(DISEASES, TEXTS),
        sample_field(DAYS, DATE_TEXTS),
        sample_field(DAYS, DATE_TEXTS),
        sample_field(COSTS, NUMBER_TEXTS + ["1.005", "-1.005", "9999999999999999.995"]),
    ]


def _generate_csv_content(rng: random.Random) -> str:
    fields = list(FEED_FIELDS)
    drifted_headers = [
        fields[::-1],
        fields[:-2],
        ["ward, east", *fields, ""],
        ["Age"],
        [],
    ]
    header = rng.choice([fields, fields, fields, *drifted_headers])
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    writer = csv.writer(
        buffer, quoting=quoting, lineterminator=rng.choice(["\n", "\r\n"])
    )
    writer.writerows([[]] * rng.choice([0, 0, 1]) + [header])
    for _ in range(rng.choice([0, 1, 5, 30]) if header else 0):
        values = dict(zip(fields, _generate_feed_record(rng)))
        record = [values.get(name, "x") for name in header]
        writer.writerow(
            rng.choice([record] * 6 + [record[:-2], [*record, ""], [], [" "]])
        )
    content = buffer.getvalue()
    return rng.choice(["", "\ufeff"]) + rng.choice([content, content.rstrip("\r\n")])
