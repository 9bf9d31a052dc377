"""Edge-case test data with frequent key collisions, ties, boundary values and malformed text.

All people, identity documents and corrupt files are synthetic.
"""

from __future__ import annotations

import random
from datetime import timedelta

from chartlake.entities import BATCH_COLUMN, ENTITIES, Entity, FieldType
from tests.tables import utc, make_zip

BLANKS = [None, ""]
TEXTS = [
    "a",
    "A",
    "a ",
    "NA",
    "null",
    "007",
    'say "hi", twice',
    "two\nlines",
    "back\\slash",
    "é",
]
TEXTS += ["\uffee", "\U0001f3e5", "cr\r\nlf"]
NUMBERS = [
    "1",
    "1.0",
    " 1 ",
    "+2",
    "-3.5",
    "0",
    "1e2",
    ".5",
    "5.",
    "12.345678912",
    "0.0000000005",
]
NUMBERS += [
    "1234567890.1234567895",
    "-0.0000000015",
    "250",
    "250",
    "12345678901234567.000000001",
]
BAD_NUMBERS = ["NaN", "1,5", "$5", "1e40", "\t1", "1\n", "١", "."]
DATES = [
    "2020-01-31",
    "2020-02-01",
    "2021-02-01",
    "2023-12-31",
    "2024-12-31",
    "2025-01-01",
]
BAD_DATES = [
    "2020",
    "2021-02-30",
    "0000-01-01",
    "2020-1-1",
    "2020-01-01\n",
    "2020-01-01T00:00:00Z",
]
BIRTH_DATES = ["1980-05-31"] * 8 + [
    "2019-02-01",
    "2023-03-31",
    "2024-06-15",
    "1904-03-01",
    "2011-03-09",
]
BIRTH_DATES += ["1903-01-01", "1582-10-10", "0001-01-01", "3023-03-01"]
BAD_TIMES = ["2024-03-10T24:00:00Z", "2024-03-10T10:00Z", "2024-03-10T10:00:00+14:01"]
BAD_TIMES += ["2024-03-10Z"]
ENCOUNTER_CLASSES = ["inpatient"] * 5 + [
    "INPATIENT",
    "inpatient ",
    "ambulatory",
    "emergency",
    "urgent-care",
]
ENCOUNTER_CLASSES += ["o'neil=x`y_z", "éa\tb  c/d"]
DESCRIPTIONS = [
    "Foo (bar) baz (disorder)",
    "Foo (disorder)",
    "Foo (x) y",
    "Foo ()",
    "Foo",
    "(a)",
]
DESCRIPTIONS += [
    "\t Foo\x0b(a (b))",
    "Foo () (b)",
    "Foo\n(two\nlines)",
    "Foo)",
    "\u00a0Foo (a)",
]
NAMES = ["Anna", "ANNA", "Ana", "Hanna", "Annä", "Joanna", "A", "\U0001f3e5nna"]
LATITUDES = ["0", "0.0", "1", "-1", "90", "-90", "89.999", "45.000000001", "45", "90.1"]
LONGITUDES = ["0", "1", "-1", "180", "-180", "179.9", "-179.95", "10", "181"]

# Clustered around March 1, April 1 and July 1, with gaps of exactly 744 hours and one second more.
BATCH_TIMES = [
    utc(text)
    for text in (
        "2024-01-30 00:00:00",
        "2024-02-29 23:59:59.5",
        "2024-03-01 00:00:00",
        "2024-03-10 02:30:00",
        "2024-04-01 00:00:00",
        "2024-04-01 00:00:01",
        "2024-06-30 23:59:59",
        "2024-07-01 00:00:00",
        "2024-11-03 04:00:00",
        "2024-11-03 05:00:00",
    )
]
BATCH_TIMESTAMPS = [
    "2024-03-10T02:30:00Z",
    "2024-06-30T23:59:59Z",
    "2024-07-01T00:00:00Z",
]
BAD_BATCH_TIMESTAMPS = [
    "2024-03-10T24:00:00Z",
    "2024-02-30T00:00:00Z",
    "2024-03-10T02:30:00",
    "latest",
]
EDGE_CASE_PATHS = [
    "top.csv",
    f"/{BATCH_TIMESTAMPS[0]}/patients.csv",
    f"north//{BATCH_TIMESTAMPS[0]}/patients.csv",
    f"north/{BATCH_TIMESTAMPS[0]}/",
    f"north/{BATCH_TIMESTAMPS[0]}",
    f"north/{BATCH_TIMESTAMPS[0]}/old/patients.csv",
    *(
        f"west/{BATCH_TIMESTAMPS[2]}/{name}"
        for name in (".csv", "..csv", ".patients.csv", "_x.csv", "a.")
    ),
    *(
        f"west/{BATCH_TIMESTAMPS[2]}/{name}"
        for name in ("patients", "patients.old.csv", "patients.csv\n")
    ),
    *(f"north/{timestamp}/patients.csv" for timestamp in BAD_BATCH_TIMESTAMPS),
    *(
        f"{feed}/{BATCH_TIMESTAMPS[0]}/providers.csv"
        for feed in ("_a", ".b", "..", "c:d", "e=f", "g*")
    ),
    f"west/{BATCH_TIMESTAMPS[2]}/a:b.csv",
]
FEEDS = ["north", "South 100%", "wést[1]", "west"]

_ROW_COUNTS = {"patients": 150, "organizations": 70, "providers": 20}


def make_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all tables deterministically from ``seed``."""
    rng = random.Random(seed)
    tables = {}
    for entity in ENTITIES:
        records = make_records(rng, entity, _ROW_COUNTS.get(entity.name, 900))
        rows = [record | {BATCH_COLUMN: rng.choice(BATCH_TIMES)} for record in records]
        tables[f"raw_{entity.name}"] = rows + rng.sample(rows, 10)

    paths = [
        f"{feed}/{timestamp}/{rng.choice([str.lower, str.upper, str.title])(entity.name + '.csv')}"
        for feed in FEEDS
        for timestamp in BATCH_TIMESTAMPS
        for entity in rng.choices(ENTITIES, k=6)
    ]
    tables["landing_files"] = [
        {
            "path": path,
            "modified_at": rng.choice(BATCH_TIMES),
            "content": _make_csv(rng, path),
        }
        for path in dict.fromkeys(paths + EDGE_CASE_PATHS)
    ]
    entries = [("north", BATCH_TIMESTAMPS[1])] * 2 + [
        (FEEDS[1], BATCH_TIMESTAMPS[0]),
        ("gone", BATCH_TIMESTAMPS[2]),
    ]
    entries += [("west", timestamp) for timestamp in BAD_BATCH_TIMESTAMPS + BLANKS]
    tables["batch_ledger"] = [
        {
            "feed": feed,
            BATCH_COLUMN: timestamp,
            "transformed_at": f"202{5 + n % 2}-06-01T00:00:00Z",
        }
        for n, (feed, timestamp) in enumerate(entries)
    ] + [{"feed": FEEDS[2], BATCH_COLUMN: BATCH_TIMESTAMPS[2], "transformed_at": ""}]
    tables["source_archives"] = _make_archives(rng)
    return tables


def make_records(rng: random.Random, entity: Entity, count: int) -> list[dict]:
    """Generate records for an entity. About 20% copy an earlier record with one field resampled."""
    records: list[dict] = []
    for _ in range(count):
        record = {f.raw: _value(rng, entity, f.raw, f.kind) for f in entity.fields}
        if records and rng.random() < 0.2:
            resampled_column = rng.choice(entity.columns)
            record = rng.choice(records) | {resampled_column: record[resampled_column]}
        records.append(record)
    return records


def _value(
    rng: random.Random, entity: Entity, column: str, field_type: FieldType
) -> str | None:
    if rng.random() < 0.06:
        malformed = {
            FieldType.NUMBER: BAD_NUMBERS,
            FieldType.DATE: BAD_DATES,
            FieldType.TIME: BAD_TIMES,
        }
        return rng.choice(BLANKS * 2 + malformed.get(field_type, []))
    if field_type is FieldType.TIME:
        return _random_timestamp(rng)
    if column == "id":
        id_cardinality = {
            "patients": 50,
            "organizations": 45,
            "providers": 6,
            "encounters": 700,
        }
        return f"{entity.name[:3]}{rng.randrange(id_cardinality[entity.name])}"
    values_by_column = {
        "patient": [
            "pat0",
            "pat1",
            f"pat{rng.randrange(55)}",
            f"pat{rng.randrange(55)}",
        ],
        "organization": ["org0", "org1", f"org{rng.randrange(50)}"],
        "provider": [f"pro{rng.randrange(8)}"],
        "encounter": ["enc0"] + [f"enc{rng.randrange(750)}"] * 4,
        "code": ["1", "2", "10", "a", "A", "é", "\uffee", "\U0001f3e5"],
        "description": DESCRIPTIONS,
        "encounterclass": ENCOUNTER_CLASSES,
        "birthdate": BIRTH_DATES,
        "deathdate": DATES + [""] * 8,
        "first": NAMES,
        "last": NAMES[:3],
        "state": TEXTS[:2],
        "county": TEXTS[:2],
        "lat": LATITUDES,
        "lon": LONGITUDES,
        **dict.fromkeys(
            ("ssn", "drivers", "passport"), ["000-00-0000", *map(str, range(80))]
        ),
    }
    values_by_type = {
        FieldType.TEXT: TEXTS,
        FieldType.NUMBER: NUMBERS,
        FieldType.DATE: DATES + [""],
    }
    return rng.choice(values_by_column.get(column, values_by_type[field_type]))


def _random_timestamp(rng: random.Random) -> str:
    """Return a timestamp in a random format, often exactly or just over a week or month from others."""
    days = rng.choice([-400, -31, -30, 0, 0, 1, 7, 8, 14, 30, 31, 32, 33, 62, 95])
    micros = rng.choice([0, 0, 0, 1, 900_000, 1_000_000])
    instant = utc("2024-03-01") + timedelta(days=days, microseconds=micros)
    tz_suffix, offset_hours = rng.choice(
        [("Z", 0), ("Z", 0), ("", 0), ("+14:00", 14), ("-03:30", -3.5)]
    )
    local_time = (instant + timedelta(hours=offset_hours)).replace(tzinfo=None)
    text = local_time.isoformat(rng.choice("TTT ")) + tz_suffix
    return text.removesuffix(" 00:00:00")


def _make_csv(rng: random.Random, path: str, count: int = 6) -> str:
    """Generate CSV content for the entity in ``path``, possibly with schema drift or corruption."""
    entity = next(
        (candidate for candidate in ENTITIES if candidate.name in path.lower()),
        ENTITIES[0],
    )
    header = list(entity.columns)
    if rng.random() < 0.4:
        header = rng.sample(header, len(header) - 1) + [header[0], "Extra ", "", "a,b"]

    def format_line(values: list[str]) -> str:
        quoted = (
            '"' + value.replace('"', '""') + '"' if set(value) & set('",\n') else value
            for value in values
        )
        return ",".join(quoted) + rng.choice(["\n", "\r\n", "\n\r\n"])

    lines = [
        format_line([rng.choice([str.lower, str.upper])(column) for column in header])
    ]
    for record in make_records(rng, entity, rng.choice([0, count, count, count])):
        values = [record.get(column) or "" for column in header]
        lines.append(format_line(values[: rng.choice([3] + [None] * 9)]))
    text = rng.choice(["", "", "\ufeff", "\n"]) + "".join(lines)
    corrupted_variants = [
        "",
        text + '"cut off',
        text + "," * len(header),
        text.rstrip("\r\n"),
    ]
    return rng.choice(corrupted_variants) if rng.random() < 0.25 else text


def _make_archives(rng: random.Random) -> list[dict]:
    def make_archive() -> bytes:
        names = [f"{rng.choice(['', 'csv/'])}{entity.name}.csv" for entity in ENTITIES]
        names += rng.sample(
            ["redo/patients.csv", "Patients.CSV", "patients.json", ".notes"], 2
        )
        return make_zip(
            {"csv/": ""} | {name: _make_csv(rng, name, 40) for name in names}
        )

    contents = [make_archive() for _ in range(9)]
    contents += [None, b"", b"no archive", make_archive()[:-30], make_zip({})]
    return [
        {
            "archive_id": archive_id,
            "feed": rng.choice(FEEDS[:2]),
            "fetched_at": rng.choice([BATCH_TIMES[1], BATCH_TIMES[6], BATCH_TIMES[7]]),
            "content": content,
        }
        for archive_id, content in enumerate(contents)
    ]
