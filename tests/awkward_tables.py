"""Small synthetic raw tables with edge-case values that tend to break jobs.

They satisfy the raw table guarantees: keys are never null, and rows that share a key are exact duplicates.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from foldcraft.sources.tables import (
    ACCOUNT_FEATURES,
    CLAIM_NUMERIC_COLUMNS,
    CLAIM_STRING_COLUMNS,
)

NAN, INFINITY = float("nan"), float("inf")

TEXTS = [
    *[
        "A",
        "a",
        " A",
        "A ",
        "B",
        "",
        " ",
        "NA",
        "null",
        "NaN",
        "ABCDEF",
        "Z" * 300,
        "#x",
        "%s",
        "`",
        "${x}",
    ],
    *['"', '""', 'a,"b"', "it's", "\\", '\\"', "x\ny", "x\r\ny", "x\r", "\n", "\t"],
    *["é", "é", "\U0001f600B", "Ａ", "ß"],
]

PAIRING_IDS = [
    *[
        "2016_1_2",
        "2016_2_1",
        "2016_1_1",
        "_2016__1_2_",
        "2016_01_002",
        "2007_1_2",
        "2008_3_999",
        "9999_1_2",
        "0_0_0",
    ],
    *[
        None,
        "",
        "___",
        " 2016_1_2",
        "2016_1_2 ",
        "2016_1_2\n",
        "2016_1",
        "2016_1_2_3",
        "2016_-1_2",
        "2016_+1_2",
    ],
    *[
        "20160_1_2",
        "2016_1_٢",
        "2016_1.0_2",
        f"2016_{'9' * 18}_1",
        f"2016_{'9' * 19}_1",
        "_" * 5000 + "2012_4_5",
    ],
]


def write_edge_case_tables(schema_dir: Path, output_dir: Path, seed: int = 7) -> None:
    """Write all raw tables to ``output_dir``, using the schemas of the tables in ``schema_dir``."""
    rng = random.Random(seed)
    tables = {
        **_generate_claims(rng),
        **_generate_accounts(rng),
        **_generate_seasons(rng),
        **_generate_image_tables(rng),
        "loss_log": _generate_loss_log(rng),
    }
    for name, records in tables.items():
        rng.shuffle(records)
        schema = pq.read_schema(schema_dir / f"{name}.parquet").remove_metadata()
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )


def _with_duplicates(rng: random.Random, records: list[dict]) -> list[dict]:
    """Duplicate a sample of rows, and add skew by repeating one row until it makes up a third of the table."""
    return (
        records
        + rng.sample(records, len(records) // 5)
        + [rng.choice(records)] * (len(records) * 3 // 5)
    )


def _random_timestamp(rng: random.Random) -> datetime:
    return datetime(2015, 1, 1) + timedelta(
        days=rng.randint(-2, 2), microseconds=rng.choice([-1, 0, 1])
    )


def _generate_claims(rng: random.Random) -> dict[str, list[dict]]:
    def generate_claim(claim_id: int) -> dict:
        numeric_values = {
            name: rng.choice(
                [None, NAN, 0.0, -0.0, *(rng.gauss(3, 2) for _ in range(8))]
            )
            for name in CLAIM_NUMERIC_COLUMNS
        }
        string_values = {
            name: rng.choice([None, *TEXTS]) for name in CLAIM_STRING_COLUMNS
        }
        overrides = {
            "v1": 0.1,
            "v2": rng.choice([0.1, None]),
            "v4": rng.choice([None, NAN]),
            "v5": rng.choice([0.0, -0.0]),
            "v7": numeric_values["v6"],
            "v3": None,
            "v22": rng.choice(
                ["HOT", string_values["v22"], f"L{claim_id}", f"M{claim_id}"]
            ),
            "v24": "only",
            "v30": rng.choice(TEXTS),
            "v47": rng.choice(["", None]),
        }
        return (
            {"id": claim_id, "target": int(rng.random() < 0.7)}
            | numeric_values
            | string_values
            | overrides
        )

    ids = rng.sample(range(-50, 1000), 298) + [2**63 - 1, -(2**63)]
    rng.shuffle(ids)
    claims = [generate_claim(claim_id) for claim_id in ids]
    scores = [
        {
            "id": claim_id,
            "model": model,
            "fold": rng.choice([0, 0, 1, 1, 2, None]),
            "p": rng.choice(
                [
                    None,
                    0.0,
                    1.0,
                    0.5,
                    0.25,
                    0.75,
                    rng.random(),
                    rng.random(),
                    rng.random(),
                ]
            ),
            "scored_at": _random_timestamp(rng),
        }
        for claim_id, model in product(
            [*ids, 5000],
            ["linear", "boosted", "extra", "forest", "Boosted", "blend", ""],
        )
        if rng.random() < 0.9
    ]
    single_class_score = {
        "id": ids[0],
        "model": "one class",
        "fold": 7,
        "p": 1.0,
        "scored_at": _random_timestamp(rng),
    }
    scores = _with_duplicates(rng, [*scores, single_class_score])
    return {
        "claims_train": claims[:200],
        "claims_test": claims[200:],
        "claim_scores": scores,
    }


def _generate_accounts(rng: random.Random) -> dict[str, list[dict]]:
    def generate_account(account_id: int, is_train: bool) -> dict:
        features = {
            name: rng.choice([0.0, 0.0, -0.0, 0.5, -2.5, rng.gauss(0, 50)])
            for name in ACCOUNT_FEATURES
        }
        overrides = {
            "f01": 0.1,
            "f03": 0.0 if is_train else rng.random(),
            "f05": features["f02"],
            "f06": features["f02"] + features["f04"],
            "f07": rng.choice([-99999.0, 99999999.0, 1.0, 2.0]),
            "f08": 0.49999999999999994,
        }
        overrides["f08"] *= rng.choice([1, -1])
        return (
            {"id": account_id, "target": int(rng.random() < 0.2)} | features | overrides
        )

    return {
        "accounts_train": [generate_account(3 * i, True) for i in range(230)],
        "accounts_test": [generate_account(3 * i + 1, False) for i in range(70)],
    }


def _generate_seasons(rng: random.Random) -> dict[str, list[dict]]:
    seasons = [1999, 2003, 2007, 2008, 2009, 2012, 2016, 2020]
    teams = [1, 2, 3, 4, 5, -6, 10**17]
    games = [
        {
            "game_id": game_id,
            "season": rng.choice([None, *seasons]),
            "wteam": rng.choice([None, 77, *teams]),
            "lteam": rng.choice([None, 9, 9, 9, 9, *teams]),
            "reported_at": _random_timestamp(rng),
        }
        for game_id in range(200)
    ]
    new_teams_game = {
        "game_id": 900,
        "season": 2021,
        "wteam": 500,
        "lteam": 501,
        "reported_at": datetime(2021, 1, 1),
    }
    rank_codes = [
        "N01",
        "w12b",
        "  X16A ",
        "N00",
        None,
        "tbd",
        "",
        "N1",
        "N012",
        "N01ab",
        "\tN01",
        "N01\n",
        "Ñ01",
    ]
    entries = [
        {
            "season": season,
            "league": team % 2,
            "team": team,
            "rank_code": rng.choice(rank_codes + rank_codes[:4]),
        }
        for season, team in product([2007, 2008, 2012, 2016], [*teams, 999])
    ]
    large_tournament = [
        {"season": 2010, "league": 5, "team": 1000 + 7 * i} for i in range(270)
    ]
    matchup_ids = PAIRING_IDS + [
        f"{s}_{a}_{b}" for s, a, b in product([2008, 2012, 2016], [1, 2, 3], [4, 5, 9])
    ]
    return {
        "season_games": _with_duplicates(rng, [*games, new_teams_game]),
        "tourney_ranks": _with_duplicates(
            rng, [*entries, *large_tournament, {"season": 2011, "league": 5, "team": 1}]
        ),
        "matchups": _with_duplicates(
            rng, [{"id": matchup_id, "pred": 0.5} for matchup_id in matchup_ids]
        ),
    }


def _generate_image_tables(rng: random.Random) -> dict[str, list[dict]]:
    image_list, files, scores = [], [], []
    for i in range(120):
        img = f"img_{i}{rng.choice(['', '', '', ' ,', chr(0x1F600), chr(0xFF21)])}.jpg"
        is_train = i % 4 > 0
        classname = rng.choice(
            [
                None,
                "C3",
                "c10",
                " c1",
                "c1\n",
                "",
                *(f"c{class_id}" for class_id in range(10)),
            ]
        )
        subject = rng.choice([None, "p0", "p0", "p0", "P0", "p0 ", "", "p1", "p2"])
        labels = {"subject": subject, "classname": classname} if is_train else {}
        image_list.append(
            {"img": img, "folder": "train" if is_train else "test"} | labels
        )
        if rng.random() < 0.9:
            files.append(
                {"path": f"train/{classname}/{img}" if is_train else f"test/{img}"}
                | _generate_image(rng)
            )
        if is_train and classname is None:
            files.append({"path": img} | _generate_image(rng))
        for fold in rng.sample(range(5), 3):
            valid_probs = [rng.choice([0.0, 0.1, 0.3]) for _ in range(10)]
            probs = rng.choice(
                [
                    None,
                    [],
                    valid_probs[:9],
                    [*valid_probs, 0.0],
                    [None, *valid_probs[1:]],
                    *[valid_probs] * 10,
                ]
            )
            scores.append(
                {
                    "img": rng.choice([img, img, img, img.upper()]),
                    "fold": fold,
                    "probs": probs,
                }
            )
    return {
        "image_list": _with_duplicates(rng, image_list),
        "image_files": files,
        "image_scores": _with_duplicates(rng, scores),
    }


def _generate_image(rng: random.Random) -> dict:
    height, width = rng.choice([(1, 1), (1, 9), (7, 1), (6, 8), (6, 8), (70, 90)])
    pixels = [rng.choice([0, 255, rng.randrange(256)]) for _ in range(height * width)]
    corruptions = [
        *[{"pixels": invalid} for invalid in (None, [], pixels[1:], [*pixels, 0])],
        *[{"pixels": [*pixels[1:], invalid]} for invalid in (None, -1, 256)],
        {"height": None},
        {"height": 0, "pixels": []},
        {"height": -height, "width": -width},
        {"height": 2**31 - 1, "width": 2**31 - 1},
    ]
    return {"height": height, "width": width, "pixels": pixels} | rng.choice(
        [*corruptions, *[{}] * 25]
    )


def _generate_loss_log(rng: random.Random) -> list[dict]:
    records = []
    for run_id in range(30):
        run = {
            "run_id": run_id,
            "search_id": run_id // 4,
            "learning_rate": rng.choice([0.01, 0.05, 0.1]),
        }
        run["max_depth"] = rng.choice([3, 6, 9])
        round_interval = rng.choice([1, 1, 3, 20_000])
        trend = rng.choice([0, 0, 0.02])
        invalid_fraction = (
            1.0 if run_id // 4 == 2 or run_id == 0 else rng.choice([0, 0.05, 0.4])
        )
        for fold, step in product(
            range(rng.randint(1, 3)), range(rng.choice([1, 8, 40, 40]))
        ):
            loss = round(1 - trend * step + rng.randrange(4) / 10, 2)
            if rng.random() < invalid_fraction:
                loss = rng.choice([None, NAN, INFINITY, -INFINITY])
            if rng.random() < 0.95:
                records.append(
                    run
                    | {"fold": fold, "round_no": step * round_interval, "loss": loss}
                )
    return _with_duplicates(rng, records)
