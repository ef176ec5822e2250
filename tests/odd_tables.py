"""Synthetic tables with many ties, missing values, hot keys, duplicates and edge-case strings."""

import random

from tests.samples import (
    INF,
    NAN,
    make_timestamp,
    make_message,
    make_prediction,
    sample,
    write_parquet_file,
)
from wristflow.schema import CATEGORIES, MEASUREMENTS
from wristflow.sources.tables import TABLE_SCHEMAS

EDGE_CASE_LABELS = ["sleep", "Sleep ", " ", "", "null", "a\t B", "ｚ", "𝒳", "it's \\"]
LABELS = ["Sleep", "Sleep", "Walk", *EDGE_CASE_LABELS]
PLACES = ["home", "home", "Home", "", "__unknown", "ｚ", "𝒳", "${x}", None]
CLASSES = {
    1: ["Sleep", "Walk", ""],
    2: ["Walk", "Sleep"],
    3: ["sleep", "Walk", "Sleep", "𝒳"],
}
VALUES = [0.0, -0.0, -1.0, 0.25, 0.5, 5.0, 1e-40, 3e8]


def _random_skewed_id(rng, count: int) -> int:
    return 0 if rng.random() < 1 / 3 else rng.randrange(count)


def _random_sample(rng, sample_id: int, labelled: bool = False) -> dict:
    def random_measurement(name):
        if rng.random() < 0.04:
            return rng.choice([None, NAN, INF, -INF])
        if name in ("yaw", "pitch", "roll"):
            return round(rng.gauss(0, 1), 2)
        return 0.1 if name == "course" else rng.choice(VALUES)

    return sample(
        sample_id,
        rng.choice(LABELS + ["Sleep"] * 12 + [None] * (0 if labelled else 8)),
        watch_id=_random_skewed_id(rng, 9),
        stamp=rng.choice(
            [
                None,
                make_timestamp(60.000001),
                *(make_timestamp(60 * minute) for minute in range(14)),
            ]
        ),
        location_type=rng.choice(PLACES),
        battery_state=rng.choice(["full", "full", None]),
        **{name: random_measurement(name) for name in MEASUREMENTS},
    )


def _add_duplicates(rng, rows: list) -> list:
    rows = rows + rng.choices(rows, k=len(rows) // 4) + [rows[0]] * (len(rows) // 3)
    rng.shuffle(rows)
    return rows


def _random_timestamp(rng):
    return make_timestamp(
        rng.choice([0, 600, 600.000001]), days=rng.choice([0, 1, 7, 8, 14, 40])
    )


def _random_messages(rng) -> list[dict]:
    payloads = (None, "", "{}", "[1]", '{"yaw":')
    edge_case_overrides = [
        {"sample_id": None},
        *({"payload": text} for text in payloads),
    ]
    return [
        make_message(
            offset,
            _random_sample(rng, _random_skewed_id(rng, 90)),
            published_at=_random_timestamp(rng),
            **rng.choice(edge_case_overrides + [{}] * 30),
        )
        for offset in range(200)
    ]


def _random_prediction(rng, prediction_id: int) -> dict:
    version = rng.choice(list(CLASSES))
    probabilities = [rng.choice([0.0, 0.15, 0.3, 0.6, 1.0]) for _ in CLASSES[version]]
    return make_prediction(
        prediction_id,
        _random_skewed_id(rng, 70),
        stamp=rng.choice(
            [
                None,
                _random_timestamp(rng),
                _random_timestamp(rng),
                make_timestamp(days=-20_000),
            ]
        ),
        predicted_activity=rng.choice(CLASSES[version]),
        probabilities=rng.choice([None, *[probabilities] * 6]),
        confidence=rng.choice(probabilities),
        model_version=version,
        scored_at=_random_timestamp(rng),
    )


def _random_tree(
    rng, version: int, tree_no: int, n_classes: int, depth: int
) -> list[dict]:
    nodes = []
    for node_no in range(2 ** (depth + 1) - 1):
        is_leaf = node_no >= 2**depth - 1
        class_votes = rng.choices(range(n_classes), k=4)
        nodes.append(
            {
                "model_version": version,
                "tree_no": tree_no,
                "node_no": node_no,
                "feature_name": (
                    "" if is_leaf else rng.choice(["pitch", "course", *CATEGORIES])
                ),
                "threshold": rng.choice([0.0, 0.1, 0.25]),
                "left_values": rng.sample(PLACES[:-1] + ["full"], rng.randrange(4)),
                "missing_left": rng.random() < 0.5,
                "left_no": -1 if is_leaf else 2 * node_no + 1,
                "right_no": -1 if is_leaf else 2 * node_no + 2,
                "class_shares": [
                    class_votes.count(n) / 4 for n in range(n_classes * is_leaf)
                ],
            }
        )
    return nodes


def make_model_tables() -> dict[str, list[dict]]:
    """Build model tables with three candidates and no trees for the last promoted version."""
    rng = random.Random(3)
    day_offsets = {
        1: (-9, 30),
        2: (0, 8),
        3: (0, 1),
        4: (7, None),
        5: (7, None),
        6: (50, None),
    }
    registry = [
        {
            "model_version": version,
            "trained_at": make_timestamp(600, days=trained_day),
            "promoted_at": promoted_day and make_timestamp(600, days=promoted_day),
            "class_labels": CLASSES[(version - 1) % 3 + 1],
        }
        for version, (trained_day, promoted_day) in day_offsets.items()
    ]
    nodes = [
        node
        for entry in registry[1:]
        for n in range(4)
        for node in _random_tree(
            rng, entry["model_version"], n, len(entry["class_labels"]), depth=n
        )
    ]
    return {"model_registry": registry, "forest_nodes": nodes}


def write_data_folder(data_dir, tables: dict[str, list[dict]]) -> str:
    """Write every table as three Parquet files. Tables missing from ``tables`` are left empty."""
    for name in TABLE_SCHEMAS:
        for part in range(3):
            rows = tables.get(name, [])[part::3]
            write_parquet_file(data_dir / f"{name}.parquet/{part}.parquet", rows, name)
    return str(data_dir)
