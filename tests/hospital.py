"""Build landing folders for tests. All people, IDs and diagnoses are synthetic."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from carelake.sources.extracts import MODEL_EXTRACTS, SUPPLEMENTARY_EXTRACTS

TEXT = pa.string()
NUMBER = pa.int64()
TIME = pa.timestamp("us")
SCHEMAS = {
    **{
        name: dict.fromkeys(extract.fields, TEXT)
        for name, extract in MODEL_EXTRACTS.items()
    },
    "extract_lines": {
        "file_name": TEXT,
        "line_no": NUMBER,
        "dataset": TEXT,
        "line_text": TEXT,
    },
    "activity_feed": {
        "event_id": NUMBER,
        "event_time": TIME,
        **dict.fromkeys(("kind", "patient", "organization"), TEXT),
    },
    "record_requests": {
        "request_id": NUMBER,
        "requested_at": TIME,
        **dict.fromkeys(("request_kind", "entity", "source_id", "new_source_id"), TEXT),
    },
}


def write_table(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write rows to a single Parquet file, filling missing columns with nulls."""
    pq.write_table(pa.Table.from_pylist(rows, pa.schema(SCHEMAS[table_name])), path)


def write_landing(folder: Path, **tables: list[dict]) -> str:
    """Write all landing tables, leaving unspecified ones empty."""
    assert set(tables) <= set(SCHEMAS)
    for name in SCHEMAS:
        file_name = f"raw_{name}" if name in MODEL_EXTRACTS else name
        write_table(folder / f"{file_name}.parquet", name, tables.get(name, []))
    return str(folder)


def encounter(
    id: str,
    patient: str,
    start: str = "2017-06-01T08:00:00",
    minutes: float | None = 30,
    **fields,
) -> dict:
    """Build a raw encounter lasting ``minutes``, or an open encounter if ``minutes`` is ``None``."""
    stop = (
        None
        if minutes is None
        else datetime.fromisoformat(start) + timedelta(minutes=minutes)
    )
    timestamps = {
        "start_time": f"{start}Z",
        "stop_time": stop and f"{stop.isoformat()}Z",
    }
    return {
        "id": id,
        "patient": patient,
        "encounterclass": "ambulatory",
        **timestamps,
        **fields,
    }


def diagnosis(patient: str, description: str, **fields) -> dict:
    """Build a raw diagnosis, which is active unless a stop date is given."""
    return {"patient": patient, "code": "1", "description": description, **fields}


def make_event(
    event_id: int, timestamp: str | None, kind: str = "encounter", **fields
) -> dict:
    """Build an activity feed event."""
    event_time = timestamp and datetime.fromisoformat(timestamp)
    return {"event_id": event_id, "event_time": event_time, "kind": kind, **fields}


def requests(*rows: tuple) -> list[dict]:
    """Build sequential requests from ``(kind, entity, source_id[, new_source_id])`` tuples."""
    columns = ("request_kind", "entity", "source_id", "new_source_id")
    return [
        {"request_id": index, **dict(zip(columns, row))}
        for index, row in enumerate(rows)
    ]


# Deliberately dirty and boundary values.
EDGE_CASE_TIMESTAMPS = (
    *(
        None,
        "",
        " ",
        "unknown",
        "2017-02-30",
        "2018-05-05T24:00:00Z",
        "2017-3-4",
        "2018-06-01",
    ),
    *("2017-01-01 00:00:00", "2016-12-31T23:59:59.999Z", "2019-01-01T00:00:00Z"),
    *(" 2018-12-31T23:59:59.9Z ", "2017-03-12T02:30:00Z", "2018-11-04T01:30:00Z"),
)
EDGE_CASE_NUMBERS = (
    *(
        None,
        "",
        " ",
        "n/a",
        "1,204.50",
        "$3",
        "1e2",
        " -0.005 ",
        "+7",
        ".5",
        "99999999999999999",
    ),
    *(
        "0",
        "10000",
        "50000",
        "50000.01",
        "100000",
        "1000000",
        "1000000.005",
        "5000000",
        "-12.345",
    ),
)
NAMES = (
    None,
    "",
    "123",
    "Ana12",
    "A1na",
    "éva ÖZ9 ",
    'O\'Neil, "Jo"',
    "two\nlines",
    "#1",
    "\\N",
)
ENCOUNTER_CLASSES = (
    *(
        "ambulatory",
        "Wellness",
        "outpatient",
        "URGENTCARE",
        "emergency",
        "wellness ",
        "home",
    ),
    *("inpatient", "inpatient", "Inpatient", None, ""),
)
DESCRIPTIONS = (
    *(
        "Hypertension",
        "Hypertensive disorder",
        "Diabetes",
        "Prediabetes",
        "diabetes ",
        "COPD",
    ),
    *(
        "Chronic congestive HEART failure",
        "Coronary Heart Disease",
        "Obesity",
        "Ménière",
        None,
    ),
    *(
        'So-called "flu", severe',
        "Atrial fibrillation",
        "x" * 3000 + " diabetic foot",
        "",
        " ",
    ),
)
SPECIALITIES = (
    *(
        "PEDIATRIC_CARDIOLOGY",
        "cardiothoracic surgery",
        "Geriatric Psychiatry",
        "PSYCHIATRY",
    ),
    *(
        "family_practice",
        "NUCLEAR_MEDICINE",
        "Critical Care",
        "EMERGENCY MEDICINE",
        None,
    ),
)
FACILITY_NAMES = (
    *(
        "ST. ANN'S (ICU)",
        "st. ann's (icu)",
        "pcp42 WEST",
        "PCP WEST",
        "",
        None,
        "ÉCOLE  2",
    ),
)
CSV_FIELDS = (
    *(
        "",
        '""',
        "NULL",
        "007",
        " a ",
        '"a,b"',
        '"say ""hi"""',
        '""""',
        "c:\\",
        "µg",
        "1.005",
    ),
)


def generate_edge_case_hospital(seed: int = 0) -> dict[str, list[dict]]:
    """Generate a small dataset with duplicates, ties, orphaned foreign keys and key skew.

    One patient accounts for about a third of the records.
    """
    rng = random.Random(seed)
    choice = rng.choice

    def random_foreign_key(prefix: str, key_count: int) -> str | None:
        if rng.random() < 1 / 3:
            return f"{prefix}0"
        return choice(
            [*(f"{prefix}{n}" for n in range(key_count + 1)), "", None, f"{prefix}1 "]
        )

    def random_valid_timestamp() -> str:
        days = rng.randrange(-60, 760, 5)
        return (
            datetime(2017, 1, 1, choice([0, 2, 9])) + timedelta(days=days)
        ).isoformat()

    def random_raw_timestamp() -> str | None:
        return (
            choice(EDGE_CASE_TIMESTAMPS)
            if rng.random() < 0.2
            else f"{random_valid_timestamp()}Z"
        )

    def generate_rows(table_name: str, count: int, **overrides) -> list[dict]:
        def generate_value(field: str, n: int) -> str | None:
            if field in overrides:
                return overrides[field](n)
            if field == "id":
                return "" if n == count - 1 else f"{table_name[:3]}{n}"
            if field in key_counts:
                return random_foreign_key(field[:3], key_counts[field])
            if "time" in field or "date" in field:
                return (
                    None
                    if field == "stop_time" and rng.random() < 0.5
                    else random_raw_timestamp()
                )
            if field in ("code", "reasoncode"):
                return choice(["1", "1", "2", "02", "3", "3", "", None])
            if field == "description":
                return choice(DESCRIPTIONS)
            return choice(
                EDGE_CASE_NUMBERS
                if MODEL_EXTRACTS[table_name].fields[field].typed
                else NAMES
            )

        fields = MODEL_EXTRACTS[table_name].fields
        rows = [
            {field: generate_value(field, n) for field in fields} for n in range(count)
        ]
        return rows if table_name == "payers" else rows + rng.sample(rows, count // 5)

    key_counts = {
        "patient": 30,
        "organization": 7,
        "provider": 12,
        "payer": 4,
        "encounter": 150,
    }
    encounters = {}
    for n in range(900):
        minutes = choice(
            [None, 0, -0.5, -1, 59, 119, 24 * 60 + 59.99, 25 * 60, 5 * 24 * 60]
        )
        encounters[n] = (
            encounter("", "", random_valid_timestamp(), minutes)
            if n % 7
            else {"start_time": random_raw_timestamp()}
        )

    def random_source_id(prefix: str) -> str | None:
        return choice(
            [f"{prefix}{rng.randrange(1, 45)}", f"{prefix}{rng.randrange(1, 6)}", None]
        )

    years = ("2016", "2017", " 2018", "2019", "2017.0", "", "99999999999")
    birthdates = (
        "2000-02-29",
        "2000-02-28",
        "1950-03-01",
        "2020-02-28",
        "2019-03-01",
        "",
        "1987-13",
    )
    payer_names = ("NO_INSURANCE", "unitedHEALTHcare", "acme_health 2", "", "no id")
    phones = ("(555) 010-0199", "1-555-010-0199", "n/a", "", None)
    events = [
        make_event(
            n,
            choice(
                [
                    None,
                    "2019-03-01T23:59:59.999",
                    "2019-03-02T00:00:00",
                    "2019-03-10T02:30:00",
                ]
            ),
            choice(
                [
                    "encounter",
                    "encounter",
                    "encounter",
                    "registration",
                    "ENCOUNTER",
                    "",
                    None,
                ]
            ),
            organization=random_foreign_key("org", 7),
        )
        for n in range(400)
    ]
    return {
        "patients": generate_rows(
            "patients", 31, birthdate=lambda n: choice(birthdates)
        ),
        "organizations": generate_rows(
            "organizations",
            8,
            org_name=lambda n: FACILITY_NAMES[n % 7],
            phone=lambda n: phones[n % 5],
        ),
        "providers": generate_rows(
            "providers", 13, speciality=lambda n: SPECIALITIES[n % 9]
        ),
        "payers": generate_rows("payers", 5, payer_name=lambda n: payer_names[n]),
        "encounters": generate_rows(
            "encounters",
            900,
            start_time=lambda n: encounters[n]["start_time"],
            stop_time=lambda n: encounters[n].get(
                "stop_time", choice(EDGE_CASE_TIMESTAMPS)
            ),
            encounterclass=lambda n: choice(ENCOUNTER_CLASSES),
        ),
        "conditions": generate_rows("conditions", 400),
        "medications": generate_rows("medications", 120),
        "procedures": generate_rows("procedures", 120),
        "payer_transitions": generate_rows(
            "payer_transitions",
            90,
            start_year=lambda n: choice(years),
            end_year=lambda n: choice(years),
        ),
        "extract_lines": _generate_edge_case_lines(rng),
        "activity_feed": events + rng.sample(events, 80),
        "record_requests": requests(
            *(
                (
                    kind,
                    entity,
                    random_source_id(entity[:3]),
                    random_source_id(entity[:3]),
                )
                for kind in ("lookup", "delete", "rekey", "rekey", "rekey", "Delete")
                for entity in (*key_counts, *["patient"] * 7, "encounter", "Patient")
            )
        ),
    }


def _generate_edge_case_lines(rng: random.Random) -> list[dict]:
    def random_line() -> str | None:
        if rng.random() < 0.15:
            return rng.choice([None, "", "  ", ",", "#note"])
        choices = (*CSV_FIELDS, *filter(None, EDGE_CASE_TIMESTAMPS))
        return ",".join(rng.choice(choices) for _ in range(rng.randrange(4, 13)))

    return [
        {
            "file_name": f"{dataset}{part}.csv",
            "line_no": n,
            "dataset": dataset,
            "line_text": random_line(),
        }
        for dataset in (*SUPPLEMENTARY_EXTRACTS, "supplies")
        for part in range(2)
        for n in range(1, 25)
    ]
