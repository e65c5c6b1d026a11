"""Small test tables covering edge cases. All teams, games and file contents are synthetic."""

from __future__ import annotations

import itertools
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from hoopcast.functions.games import DETAILED_COLUMNS, RESULT_COLUMNS
from hoopcast.models.model import MODEL_NAMES
from hoopcast.sources.games import CSV_HEADERS
from hoopcast.sources.tables import STREAM_SCHEMAS

# These IDs sort differently as numbers and as strings, and the last two are equal when cast to double.
TEAMS = (0, 9, 10, 101, 2**33, 2**53, 2**53 + 1)
LATE_TEAMS = (55, 10**17)
BAD_IDS = (
    None,
    "",
    "2024_10_9",
    "2024_9_9",
    "2024_09_10",
    " 2024_9_10",
    "2024_9_10\n",
    "2024_9_１０",
    "2024_-9_10",
    "2024_+9_10",
    "2024_9",
    "2024_9_10_11",
    "2024_9_" + "1" * 19,
)
EDGE_CASE_PREDS = (
    None,
    math.nan,
    math.inf,
    -0.1,
    1.1,
    0.0,
    1.0,
    0.5,
    0.1,
    0.3,
    0.7,
    1e-9,
    0.1 + 0.2,
)

_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "float": pa.float32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<int>": pa.list_(pa.int32()),
    "array<float>": pa.list_(pa.float32()),
}


def make_arrow_table(schema: str, rows: list) -> pa.Table:
    """Build an Arrow table from a Spark DDL schema and rows given as tuples or dicts. Missing keys become null."""
    arrow_schema = pa.schema(
        (name, _TYPES[type_name])
        for name, type_name in map(str.split, schema.split(","))
    )
    return pa.Table.from_pylist(
        [
            row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
            for row in rows
        ],
        arrow_schema,
    )


def write(tables: dict[str, pa.Table], output_dir: Path) -> str:
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def timestamp_at_hour(hours: float) -> datetime:
    """Return the timestamp offset by `hours` from 2024-01-01 00:00 UTC."""
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(hours=hours)


def edge_case_tables() -> dict[str, pa.Table]:
    rng = random.Random(7)

    def make_skewed_table(schema: str, rows: list) -> pa.Table:
        rows_with_duplicates = (
            rows + rng.sample(rows, len(rows) // 10) + rows[:1] * (len(rows) // 2)
        )
        return make_arrow_table(
            schema, rng.sample(rows_with_duplicates, len(rows_with_duplicates))
        )

    return {
        "games": make_skewed_table(STREAM_SCHEMAS["games"], _games(rng)),
        "scored_rows": make_skewed_table(
            STREAM_SCHEMAS["scored_rows"], _scored_rows(rng)
        ),
        "matchup_requests": make_skewed_table(
            STREAM_SCHEMAS["matchup_requests"],
            [
                (i, matchup_id, timestamp_at_hour(i))
                for i, matchup_id in enumerate(_matchup_ids(2025) * 2)
            ],
        ),
        "submission_rows": make_skewed_table(
            "entry_id bigint, matchup_id string, pred double, submitted_at timestamp",
            _submission_rows(rng),
        ),
        "batch_scores": make_skewed_table(
            "run_id bigint, epoch_no int, phase string, batch_no int, outcomes array<int>, preds array<float>",
            _batch_scores(rng),
        ),
        "loss_history": make_skewed_table(
            "run_id bigint, model_name string, learning_rate double, epoch_no int, train_loss double, val_loss double",
            _loss_history(rng),
        ),
        "csv_lines": make_arrow_table(
            "file_name string, line_no bigint, line_text string",
            [
                (name, line_no, line)
                for name, lines in csv_files().items()
                for line_no, line in enumerate(lines, 1)
            ],
        ),
        "teams": make_arrow_table(
            "team_id bigint, team_name string",
            [(9, " Nine "), (10, None), (55, "Øst"), (77, "Idle")],
        ),
        **_models(rng),
    }


def league_tables() -> dict[str, pa.Table]:
    """Return the edge-case tables plus 3,000 games among 30 teams whose fixed strengths determine most outcomes."""
    rng, rows = random.Random(11), []
    for game_id in range(1000, 4000):
        points = {
            team: round(rng.gauss(team - 140, 8))
            for team in rng.sample(range(200, 230), 2)
        }
        loser, winner = sorted(points, key=points.get)
        result = (
            rng.choice((2019, 2020, 2022, 2024)),
            winner,
            loser,
            points[winner],
            points[loser],
        )
        rows.append(
            {
                "game_id": game_id,
                "loaded_at": timestamp_at_hour(0),
                **dict(zip(RESULT_COLUMNS, result)),
            }
        )
    tables = edge_case_tables()
    return tables | {
        "games": pa.concat_tables(
            [tables["games"], make_arrow_table(STREAM_SCHEMAS["games"], rows)]
        )
    }


def csv_files() -> dict[str, list[str]]:
    headers = [CSV_HEADERS[name] for name in DETAILED_COLUMNS]
    header = ",".join(headers)
    other_cells = ",".join(map(str, range(1, 29)))
    first_cells = (
        "2020",
        "2020",
        " 7 ",
        '"8"',
        ' " 9" ',
        "NA",
        "",
        '""',
        "-3",
        "007",
        "x",
        "1.5",
        "+4",
        "9" * 19,
        '"1,2"',
    )
    notes = (
        "plain",
        '"a, ""b"", c"',
        '","',
        "Øst 東",
        '"' + 'long, ""note"" ' * 2000 + '"',
        "",
    )
    return {
        "results.csv": [
            header,
            *(f"{cell},{other_cells}" for cell in first_cells),
            "",
            header,
            other_cells,
            f"1,{other_cells},2",
        ],
        "a 100% [reversed]+.csv": [
            ",".join([' "Notes"', *headers[::-1]]),
            *(f"{note},{other_cells},2021" for note in notes),
        ],
        "lower_case.csv": [header.replace("Season", "season"), f"2020,{other_cells}"],
        "_header_only.csv": [header],
        "007": [
            "a,b,c,d,e,7",
            "1,1.5,NA,.5,x,1",
            "-2,3,,1e-3",
            "3,-4.E2,,+2,5,2,surplus",
        ],
    }


def _games(rng: random.Random) -> list[dict]:
    column_names = [column.split()[0] for column in STREAM_SCHEMAS["games"].split(",")]

    def game(game_id: int, **overrides: object) -> dict:
        winner, loser = rng.sample(TEAMS, 2)
        loser_score = rng.randint(40, 80)
        defaults = {
            "game_id": game_id,
            "season": rng.choice((2019, 2020, 2022, 2024)),
            "w_team_id": winner,
            "l_team_id": loser,
            "w_score": loser_score + rng.randint(1, 30),
            "l_score": loser_score,
            "w_loc": "H",
            "l_blk": 4,
            "l_ftm": 1,
            "l_fta": 3,
            "loaded_at": timestamp_at_hour(rng.randint(-5, 3)),
        }
        return (
            {
                name: (
                    rng.randint(15, 30)
                    if name.endswith(("a", "a3"))
                    else rng.randint(0, 15)
                )
                for name in column_names
            }
            | defaults
            | overrides
        )

    edge_cases = [
        *({name: None} for name in DETAILED_COLUMNS),
        {"w_team_id": 9, "l_team_id": 9},
        {"w_score": 50, "l_score": 50},
        {"w_score": 2, "l_score": 60},
        {"w_fta": 0, "w_fga3": 0},
        {"w_ast": -1},
        {"season": 2024, "w_team_id": LATE_TEAMS[0], "l_team_id": LATE_TEAMS[0]},
        {"season": 2024, "l_team_id": LATE_TEAMS[1]},
        {"season": 2026, "w_score": None},
    ]
    rows = [game(i) for i in range(80)] + [
        game(100 + i, **edge_case) for i, edge_case in enumerate(edge_cases)
    ]
    corrections = [
        game(i, loaded_at=rows[i]["loaded_at"] + timedelta(hours=i % 3 * 4))
        for i in range(1, 13)
    ]
    return (
        rows
        + corrections
        + [
            rows[20] | {"w_score": None},
            rows[21] | {"w_pf": None, "l_pf": 3},
            rows[21] | {"w_pf": 3, "l_pf": None},
        ]
    )


def _scored_rows(rng: random.Random) -> list[tuple]:
    rows = [(0, "a", 1, 0.62, timestamp_at_hour(0))]
    for example_id in range(1, 300):
        outcome = rng.choice((0, 1, 0, 1, 0, 1, None, -1))
        for model_name in rng.sample(("a", "b", "B", "a"), 3):
            pred = (
                rng.choice(EDGE_CASE_PREDS)
                if rng.random() < 0.2
                else rng.betavariate(2 + (outcome == 1), 2)
            )
            rows.append(
                (
                    example_id,
                    model_name,
                    outcome,
                    pred,
                    timestamp_at_hour(rng.randint(-30, 30)),
                )
            )
    rows += [(i, "constant", i % 2, 0.5, timestamp_at_hour(i)) for i in range(20)]
    rows += [(i, "only_wins", 1, i / 5, timestamp_at_hour(0)) for i in range(4)] + [
        (1, "only_a_loss", 0, 0.9, timestamp_at_hour(-(10**6)))
    ]
    rows += [
        (i, "narrow", i % 2, 0.25 + i * 2.0**-20, timestamp_at_hour(0))
        for i in range(5)
    ]
    return rows + [(1, "unusable", 1, None, timestamp_at_hour(0))]


def _matchup_ids(season: int) -> list[str | None]:
    return [
        *(f"{season}_{low}_{high}" for low, high in itertools.combinations(TEAMS, 2)),
        *BAD_IDS,
    ]


def _submission_rows(rng: random.Random) -> list[tuple]:
    all_matchup_ids = [
        f"2024_{low}_{high}" for low, high in itertools.combinations(TEAMS, 2)
    ]
    rows = [
        (entry_id, matchup_id, 0.5, timestamp_at_hour(0))
        for entry_id in (1, 2, 3)
        for matchup_id in all_matchup_ids
    ]
    for entry_id, matchup_id in itertools.product(
        (4, 5, 5, 6), _matchup_ids(2024) + _matchup_ids(2020)[:9]
    ):
        rows.append(
            (
                entry_id,
                matchup_id,
                rng.choice((*EDGE_CASE_PREDS, rng.random())),
                timestamp_at_hour(rng.randint(0, 1)),
            )
        )
    return rows + [
        (7, "2025_9_10", 0.4, timestamp_at_hour(0)),
        (8, None, None, timestamp_at_hour(0)),
    ]


def _batch_scores(rng: random.Random) -> list[tuple]:
    rows = []
    for batch_key in itertools.product((1, 2), (1, 2), ("train", "val"), range(4)):
        batch_size = rng.choice((0, 1, 3, 8))
        rows.append(
            (
                *batch_key,
                rng.choices((0, 1, 1, None, -1), k=batch_size),
                rng.choices(EDGE_CASE_PREDS, k=batch_size),
            )
        )
    return rows + [(3, 1, "train", 0, [1, 0], [math.nan, math.nan])]


def _loss_history(rng: random.Random) -> list[tuple]:
    rows = []
    for run_id in range(24):
        for epoch in rng.sample(range(1, 40), rng.randint(1, 30)):
            losses = (
                (
                    rng.choice((None, math.nan))
                    if rng.random() < 0.2
                    else rng.randint(5, 40) / 100
                )
                for _ in "tv"
            )
            rows.append(
                (
                    run_id,
                    "aA"[run_id % 2],
                    (0.01, 0.001)[run_id % 3 == 0],
                    epoch,
                    *losses,
                )
            )
    return rows + [
        (99, "a", 0.01, epoch, 0.2, math.inf if epoch < 9 else 0.01)
        for epoch in range(1, 11)
    ]


def _models(rng: random.Random) -> dict[str, pa.Table]:
    def sample_normal(n: int) -> list[float]:
        return [rng.gauss(0, 0.3) for _ in range(n)]

    def sample_weights(hidden_dim: int) -> tuple:
        width = hidden_dim or 33
        variances = [rng.uniform(0.5, 2) for _ in range(width)]
        return (
            *map(sample_normal, (33 * hidden_dim, hidden_dim, width, width, width)),
            variances,
            sample_normal(width),
            0.1,
        )

    metadata = (
        '{"model_type": "log_reg", "embedding_dim": 8, "num_teams": 5000000000}',
        '{"num_teams": 3}',
        None,
    )
    array_columns = (
        "hidden_weight",
        "hidden_bias",
        "bn_weight",
        "bn_bias",
        "bn_mean",
        "bn_var",
        "out_weight",
    )
    shared_embedding = sample_normal(16)
    return {
        "saved_models": make_arrow_table(
            ", ".join(
                [
                    "model_name string, metadata_json string",
                    *(f"{name} array<float>" for name in array_columns),
                    "out_bias float",
                ]
            ),
            [
                (name, metadata_json, *sample_weights(hidden_dim))
                for name, metadata_json, hidden_dim in zip(
                    MODEL_NAMES, metadata, (32, 0, 0)
                )
            ],
        ),
        "team_embeddings": make_arrow_table(
            "team_id bigint, model_name string, embedding array<float>",
            [
                (
                    team,
                    name,
                    shared_embedding if team in (0, 10, 2**33) else sample_normal(16),
                )
                for i, name in enumerate(MODEL_NAMES)
                for team in (*TEAMS[2 * i :], 55, 77)
            ],
        ),
    }
