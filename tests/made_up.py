"""Synthetic source tables for tests. All names, votes and malformed documents are fictional."""

import json
import random
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.sources.tables import SOURCE_SCHEMAS


class Vote(NamedTuple):
    viewer_id: int | None = 1
    participant_name: str | None = "Ash"
    edition_year: int | None = 2020
    vote_date: date | None = date(2020, 5, 1)
    vote: int | None = 5
    vote_mode: str | None = "TV"
    vote_category: int | None = 1
    received_at: datetime = datetime(2020, 5, 1, 20)


def make_vote(
    viewer, participant, year, score=5, mode="TV", category=1, **overrides
) -> Vote:
    """Build a vote cast at 20:00 on 1 May of its edition year, with optional field overrides."""
    received_at = datetime(year, 5, 1, 20)
    base_vote = Vote(
        viewer,
        participant,
        year,
        received_at.date(),
        score,
        mode,
        category,
        received_at,
    )
    return base_vote._replace(**overrides)


def write_file(path: Path, table: str, rows: list[tuple]) -> None:
    schema = to_arrow_schema(SOURCE_SCHEMAS[table])
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write(output_dir: Path, tables: dict[str, list[tuple]], files: int = 1) -> str:
    """Write all source tables as Parquet. Tables missing from `tables` are written empty."""
    for table in SOURCE_SCHEMAS:
        for part in range(files):
            path = output_dir / f"{table}.parquet" / f"part-{part}.parquet"
            write_file(path, table, tables.get(table, [])[part::files])
    return str(output_dir)


# Fifteen valid votes covering every tariff rule and its boundary values.
SMALL_VOTES = [
    make_vote(1, "Ash", 2013, 5, "Facebook"),
    make_vote(1, "Ash", 2013, 4, "TV", category=2),
    make_vote(2, "Bay", 2013, 3, "Phone"),
    make_vote(3, "Bay", 2015, 2, "Instagram"),
    make_vote(3, "Bay", 2016, 2, "Instagram"),
    make_vote(1, "Bay", 2019, 1, "TV"),
    make_vote(2, "Ash", 2019, 1, "SMS"),
    make_vote(2, "Ash", 2020, 4, "Instagram"),
    make_vote(2, "Bay", 2020, 3, "TV", category=3),
    make_vote(3, "Ash", 2021, 5, "Phone"),
    make_vote(1, "Ash", 2022, 5, "Facebook"),
    make_vote(1, "Ash", 2022, 4, "TV", category=2),
    make_vote(2, "Ash", 2022, 3, "TV"),
    make_vote(2, "Bay", 2022, None, "TV"),
    make_vote(3, "Ash", 2023, 2, "TV"),
]
SMALL_CONTEST = {
    "counties": [(1, "North"), (2, "South")],
    "age_groups": [(1, "18-24"), (2, "25-34")],
    "editions": [(year,) for year in range(2013, 2024)],
    "participants": [("Ash", 1), ("Bay", 2), ("Cyd", 2), ("Dee", 9)],
    "viewers": [(1, 1, 1), (2, 2, 2), (3, 1, 1), (4, 2, 1)],
    "votes": SMALL_VOTES,
}

_YEARS = [2013, 2015, 2016, 2019, 2020, 2021, 2022, 2023]
_MODES = ["Facebook", "Instagram", "TV", "Phone"]
_EDGE_CASE_MODES = [None, "", "tv", "TV ", "App", "Téléviseur", "Set-top box"]
_PARTICIPANT_NAMES = [
    "Ash",
    "ash",
    "Bay",
    "Cyd",
    "Éire",
    "Ｚed",
    "🎸 Duo",
    "",
    'O\'Neil, "Jr"/2',
    "n" * 300,
]
_VIEWER_IDS = [-(2**63), -7, *range(40), 2**40, 2**63 - 1]


def _sample_with_edge_cases(
    rng: random.Random,
    typical_values: list,
    edge_cases: list,
    edge_case_rate: float = 0.1,
):
    return rng.choice(edge_cases if rng.random() < edge_case_rate else typical_values)


def _generate_messy_votes(rng: random.Random) -> list[Vote]:
    votes = []
    for _ in range(1500):
        year = rng.choice(_YEARS)
        vote_date = date(year, 12, 26) + timedelta(days=rng.randrange(9))
        seconds = rng.choice([0, 60, 899, 900, 72_000, 86_399, rng.randrange(86_400)])
        delay = timedelta(
            days=_sample_with_edge_cases(rng, [0], [1, 30, 2000]), seconds=seconds
        )
        votes.append(
            Vote(
                _sample_with_edge_cases(rng, _VIEWER_IDS, [None, 777]),
                _sample_with_edge_cases(
                    rng,
                    _PARTICIPANT_NAMES,
                    [None, "Dee", "Twin", "ASH ", "Éire", "x\n" * 2000],
                ),
                _sample_with_edge_cases(rng, [year], [None, 0, 1900, 2031, 20222, -1]),
                _sample_with_edge_cases(
                    rng, [vote_date], [None, date(1970, 1, 1), date.min, date.max], 0.03
                ),
                _sample_with_edge_cases(rng, list(range(1, 11)), [None, -1, 0, 99]),
                _sample_with_edge_cases(rng, _MODES, _EDGE_CASE_MODES),
                _sample_with_edge_cases(rng, [1, 1, 2], [None, 0, 3]),
                datetime.combine(vote_date, time()) + delay,
            )
        )
    for original in rng.sample(votes, 60):
        resubmitted_at = original.received_at + timedelta(days=rng.choice([0, 3000]))
        votes.append(
            original._replace(vote=rng.choice([None, 1, 9]), received_at=resubmitted_at)
        )
    for original in rng.sample(votes, 15):
        received_at = original.received_at
        for _ in range(rng.randrange(8, 25)):
            received_at += timedelta(
                seconds=_sample_with_edge_cases(rng, [0, 1, 59, 60], [60.000001], 0.05)
            )
            votes.append(original._replace(received_at=received_at))

    # Late-arriving rows that map one date to a second edition, and an orphaned date
    # to its first valid edition.
    late_received_at = datetime(2022, 6, 1)
    votes.append(
        make_vote(
            5, "Bay", 2016, vote_date=date(2015, 12, 27), received_at=late_received_at
        )
    )
    votes.append(make_vote(5, "Bay", 2012, vote_date=date(2013, 9, 1)))
    votes.append(
        make_vote(
            6, "Bay", 2013, vote_date=date(2013, 9, 1), received_at=late_received_at
        )
    )

    # Create a hot key: a third of all rows are duplicates of one vote.
    votes += [make_vote(3, "Ash", 2020)] * (len(votes) // 2)
    rng.shuffle(votes)
    return votes


def _generate_messy_body(rng: random.Random) -> str | None:
    fields = {
        "viewer_sk": rng.randrange(12),
        "viewer_age_group": rng.choice(["18-24", "65+"]),
        "viewer_county": rng.choice(["North", "South"]),
        "viewer_category": rng.choice(["audience", "audience", "experts jury"]),
        "participant_sk": rng.randrange(4),
        "participant_name": rng.choice(_PARTICIPANT_NAMES),
        "participant_county": "North",
        "timeSK": rng.randrange(5),
        "edition_year": _sample_with_edge_cases(
            rng, [2013, 2020, 2020, 2021, 2023], [0, "2020", "2021", 2020.0]
        ),
        "vote_date": "2020-05-01",
        "vote": rng.randrange(1, 4),
        "cost": rng.choice([0.0, 0.2, 0.20000000298023224, 0.5, 1, 0.495, -0.125, 1e9]),
        "vote_mode": _sample_with_edge_cases(
            rng, ["Instagram", *_MODES], _EDGE_CASE_MODES
        ),
        "origin": {"edition_year": 2020, "vote_mode": "Instagram"},
        "Vote": [1],
    }
    mistyped_values = [None, "7", 7.5, 2**40, True, [], {"a": "b"}]
    selected_fields = rng.sample(
        list(fields), _sample_with_edge_cases(rng, [len(fields)], [12, 5])
    )
    body = json.dumps(
        {
            name: _sample_with_edge_cases(rng, [fields[name]], mistyped_values, 0.04)
            for name in selected_fields
        },
        ensure_ascii=rng.random() < 0.5,
        separators=rng.choice([(",", ":"), (" , ", " :\t")]),
    )
    escaped_body = body.replace("Instagram", "\\u0049nstagram").replace(
        '"vote"', '"v\\u006fte"'
    )
    invalid_bodies = [
        None,
        "",
        "[]",
        "{}",
        "null",
        "7",
        f"[{body}]",
        body[:-1],
        body + "}",
        body * 2,
    ]
    return _sample_with_edge_cases(
        rng, [body, body, f" {body} ", escaped_body], invalid_bodies
    )


def _generate_messy_changes(rng: random.Random) -> list[tuple]:
    changes = []
    for change_id in range(400):
        changed_at = datetime(rng.choice(_YEARS), 12, rng.randrange(26, 31))
        changed_at += timedelta(microseconds=rng.choice([-1, 0, 0, 1]))
        viewer_id = _sample_with_edge_cases(
            rng, [*_VIEWER_IDS[:25], 777, 888], [3], 1 / 3
        )
        is_deleted = rng.random() < 0.15
        age_group = None if is_deleted else _sample_with_edge_cases(rng, [1], [None])
        county = None if is_deleted else rng.choice([1, 1, 2, None])
        changes.append(
            (change_id, viewer_id, changed_at, is_deleted, age_group, county)
        )
    return changes + rng.sample(changes, 30)


def generate_messy_contest(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate tables with nulls, ties, duplicates, orphaned keys, edge-case text and a hot key."""
    rng = random.Random(seed)
    return {
        "counties": [
            (1, "North"),
            (2, "South"),
            (3, "North"),
            (4, None),
            (5, "c" * 51),
        ],
        "age_groups": [
            (1, "18-24"),
            (2, "65+"),
            (3, None),
            (4, "18-24"),
            (5, "nobody"),
        ],
        "editions": [(year,) for year in [*_YEARS, 2024, 3000]],
        "participants": [
            *((name, 1 + index % 4) for index, name in enumerate(_PARTICIPANT_NAMES)),
            *[
                ("Twin", 1),
                ("Twin", 1),
                ("Bay", 9),
                ("Dee", None),
                (None, 1),
                ("Unsung", 2),
            ],
        ],
        "viewers": [
            (
                viewer_id,
                _sample_with_edge_cases(rng, [1, 2, 3, 4], [None, 9]),
                _sample_with_edge_cases(rng, [1, 2, 3, 4], [None, 9]),
            )
            for viewer_id in _VIEWER_IDS
        ],
        "votes": _generate_messy_votes(rng),
        "vote_docs": [
            (f"{rng.getrandbits(128):032x}", _generate_messy_body(rng))
            for _ in range(900)
        ],
        "viewer_changes": _generate_messy_changes(rng),
        "viewer_corrections": [
            (
                n,
                rng.choice([*_VIEWER_IDS, 777, 888]),
                *rng.choices([1, 2, 3, 4, 9, None], k=2),
            )
            for n in rng.sample(range(40), 40)
        ],
        "participant_corrections": [
            *[
                (7, "Twin", 2),
                (2, "Dee", 1),
                (1, "Dee", None),
                (3, "Cyd", 9),
                (4, "Bay", 3),
            ],
            *[(5, "ASH ", 4), (6, "Newcomer", 1), (8, "Unsung", None)],
        ],
        "tariff_rules": [
            (30, "mixed", None, None, None, None, Decimal("0.75")),
            (20, "mixed", 1, 2016, None, "TV", Decimal("2.00")),
            (10, "mixed", 2, None, 2019, None, Decimal("0.00")),
            (40, "narrow", None, 2021, 2018, None, Decimal("9.95")),
            (50, "narrow", None, None, None, "", Decimal("0.05")),
            (60, "unused", 7, None, None, None, Decimal("1.00")),
        ],
    }
