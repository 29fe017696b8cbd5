"""Generate synthetic input tables with a high rate of edge cases.

Labels have low cardinality, so keys collide, means tie and weights cancel out. The deliberately
corrupted values are synthetic test data.
"""

import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.builders import (
    CASES,
    FEED_START,
    RAW,
    REVISIONS,
    make_revision,
    row,
    build_workbook,
)
from waitscope.schema import RELEASE_HEADERS

AUTHORITIES = ["North", "South", "Côte"]
HOSPITALS = [
    "General",
    'St. "Anne", East',
    "Two\r\nLines\\",
    "Mill",
    "Park",
    "Quay",
    "Ｚ",
    "🏥",
]
PROCEDURES = ["Hip", "Knee", "Eye", "Ear", "Toe", "All Other Procedures"]

EDGE_CASE_VALUES = {
    "year": [
        None,
        "FY23/24",
        "",
        "2018-19",
        " 2024/25\t",
        "2023",
        "2024/2025",
        "1999/00",
        "２０２３",
    ],
    "quarter": [None, "Q5", "q2", " Q3\xa0", "", "Q0"],
    "authority": [
        None,
        "",
        " ",
        "All Health Authorities",
        " North\n",
        "NORTH",
        "All Sites",
    ],
    "hospital": [
        None,
        "",
        "All Facilities",
        " All Facilities\xa0",
        "all facilities",
        "\x1fx",
    ],
    "procedure": [None, "", "All Procedures", "All  Other Procedures", "hip", "Hip　"],
    "count": [
        None,
        "",
        "<5",
        " <5",
        "<5",
        0,
        0,
        -2,
        -5,
        "5.0",
        "+7",
        "1e2",
        "5.",
        ".5",
        "60e-1",
    ]
    + [
        "NaN",
        "n/a",
        "1,204",
        "5d",
        "0x10",
        "1e999",
        "1e30",
        "٣",
        "\xa08",
        "-0",
        "Infinity",
    ],
    "days": [
        None,
        None,
        None,
        "",
        "NaN",
        0,
        -3.5,
        "40.25",
        "17.899999999999999",
        "1.82e2",
        "7d",
    ],
}


def write_edge_case_tables(output_dir: Path, seed: int) -> None:
    """Write all seven input tables to the output directory as Parquet files."""
    rng = random.Random(seed)
    current_release = _generate_release(rng)
    upload_metadata = {"file_name": ["a", "b", "c"], "modified_at": [FEED_START] * 3}
    workbook = build_workbook([row(), row(hospital="All Facilities")])
    csv_text = ",".join(RELEASE_HEADERS)
    tables = {
        "wait_release": pa.Table.from_pylist(current_release, RAW),
        "prior_release": pa.Table.from_pylist(
            _generate_prior_release(rng, current_release), RAW
        ),
        "wait_revisions": pa.Table.from_pylist(_generate_revisions(rng), REVISIONS),
        "wait_cases": pa.Table.from_pylist(_generate_cases(rng), CASES),
        "area_population": _generate_population(rng),
        "release_workbooks": pa.table(
            {
                "workbook_id": [3, 2, 1],
                **upload_metadata,
                "content": [workbook, workbook, b""],
            }
        ),
        "release_csvs": pa.table(
            {"csv_id": [1, 2, 3], **upload_metadata, "content": [csv_text, "", "é"]}
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")


def _maybe_edge_case(
    rng: random.Random, default, edge_cases: list, probability: float = 0.06
):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _random_measures(rng: random.Random, slow: bool = False) -> dict:
    p50 = rng.choice([10, 10.1, 10.1, 12.5, 20, 30.3, 45]) + (172 if slow else 0)
    return {
        "waiting": _maybe_edge_case(
            rng, rng.randrange(5, 40), EDGE_CASE_VALUES["count"], 0.25
        ),
        "completed": _maybe_edge_case(
            rng, rng.choice([5, 5, 10, 15]), EDGE_CASE_VALUES["count"], 0.15
        ),
        "p50": _maybe_edge_case(rng, p50, EDGE_CASE_VALUES["days"], 0.1),
        "p90": _maybe_edge_case(
            rng,
            rng.choice([200, 363.9, 364, 364.1, 500]),
            EDGE_CASE_VALUES["days"],
            0.15,
        ),
    }


def _random_labels(rng: random.Random, **defaults) -> dict:
    return {
        name: _maybe_edge_case(rng, value, EDGE_CASE_VALUES[name], 0.04)
        for name, value in defaults.items()
    }


def _generate_release(rng: random.Random) -> list[dict]:
    rows = []
    for quarter_index in range(2017 * 4, 2025 * 4):
        for hospital_index, hospital in enumerate(HOSPITALS):
            authority = AUTHORITIES[
                (hospital_index + (hospital == "Mill" and quarter_index % 12 > 5)) % 3
            ]
            for procedure in PROCEDURES:
                if procedure == "Toe" and quarter_index < 2019 * 4:
                    continue
                for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 1, 2, 2])):
                    labels = _random_labels(
                        rng,
                        year=quarter_index // 4,
                        quarter=f"Q{quarter_index % 4 + 1}",
                        authority=authority,
                        hospital=hospital,
                        procedure=procedure,
                    )
                    rows.append(
                        row(**labels, **_random_measures(rng, slow=hospital == "Park"))
                    )
    return rows + rng.sample(rows, 100)


def _generate_prior_release(
    rng: random.Random, current_release: list[dict]
) -> list[dict]:
    rows = []
    for raw_row in current_release:
        if (raw_row["fiscal_year"], raw_row["quarter"]) == (
            "2024/25",
            "Q4",
        ) or rng.random() < 0.03:
            continue
        prior_row = dict(raw_row)
        if rng.random() < 0.15:
            prior_row.update(list(row(**_random_measures(rng)).items())[5:])
        if raw_row["hospital_name"] == "Quay":
            prior_row["hospital_name"] = rng.choice(
                ["Old Quay", "Old Quay", "Quay Annex"]
            )
        rows.append(prior_row)
    return rows


def _generate_revisions(rng: random.Random) -> list[dict]:
    revisions = [
        make_revision(
            revision_id,
            hour=rng.randrange(12) * 12,
            change=_maybe_edge_case(
                rng, rng.choice(["upsert", "upsert", "delete"]), [None, "Upsert"]
            ),
            delay_hours=rng.choice([0, 24, 24.001, 500]),
            **_random_labels(
                rng,
                year=rng.choice([2023, 2024, 2024, 2030]),
                quarter=rng.choice(["Q1", "Q4"]),
                authority="North",
                hospital=rng.choice(["General", "Ｚ"]),
                procedure=rng.choice(PROCEDURES[:3]),
            ),
            **_random_measures(rng, slow=rng.random() < 0.3),
        )
        for revision_id in rng.sample(range(1000), 300)
    ]
    return revisions + rng.sample(revisions, 60)


def _generate_cases(rng: random.Random) -> list[dict]:
    cases = []
    for case_id in range(900):
        listed_on = date(2021, 12, 31) + timedelta(days=rng.randrange(95) * 13)
        wait_days = rng.choice(
            [0, 1, 13, 90, 91, 182, 183, 364, 365, rng.randrange(500), -4]
        )
        case = {
            "patient_id": rng.randrange(500),
            "prior_case_id": _maybe_edge_case(
                rng, None, [case_id - 1] * 4 + [case_id + 1, case_id, -7], 0.6
            ),
            "health_authority": rng.choice(AUTHORITIES),
            "hospital_name": rng.choice(HOSPITALS[:2]),
            "procedure_group": rng.choice(PROCEDURES[:2]),
            "urgency": _maybe_edge_case(
                rng, "elective", [" URGENT\xa0", "Semi-Urgent", "unassessed"], 0.3
            ),
            "age_years": rng.choice([-1, 0, 19, 20, 44, 45, 64, 65, 120, 121, 999]),
            "listed_on": _maybe_edge_case(
                rng, listed_on, [date(1969, 12, 31), date(2000, 3, 31)], 0.005
            ),
            "closed_on": listed_on + timedelta(days=wait_days),
            "outcome": _maybe_edge_case(
                rng, "completed", ["removed", "transferred", "Completed"], 0.2
            ),
        }
        case_with_nulls = {
            name: _maybe_edge_case(rng, value, [None], 0.04)
            for name, value in case.items()
        }
        cases.append({"case_id": case_id, **case_with_nulls})
    return cases + rng.sample(cases, 90)


def _generate_population(rng: random.Random) -> pa.Table:
    schema = pa.schema(
        {
            "area_id": pa.int64(),
            "health_authority": pa.string(),
            "fiscal_year_start": pa.int32(),
            "age_band": pa.string(),
            "residents": pa.int64(),
        }
    )
    rows = [
        (
            area_id,
            authority,
            year,
            age_band,
            _maybe_edge_case(rng, rng.randrange(9000), [None, 0, -5]),
        )
        for area_id, authority in enumerate(["North", "North", "South", " Côte"])
        for year in range(2020, 2025)
        for age_band in ("0-19", "20-44", "45-64", "65+", "unknown")
    ]
    return pa.Table.from_pylist(
        [dict(zip(schema.names, record)) for record in rows], schema
    )
