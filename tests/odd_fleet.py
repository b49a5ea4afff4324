"""Synthetic test data for a small fleet, including deliberately malformed lines and messages.

Machine 1 is a test rig and the hot key, with a large group of exact duplicates. Machine 2 reports hourly
across a daylight saving transition. Machines 3 and 4 end just before and exactly at the warm-up length.
Machine 5 has no failures and a constant sensor. Machine 6 is missing from the machines table, and
machine 7 is registered only through a delivery file.
"""

import json
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from wearwatch.schema import (
    COMPONENTS,
    ERRORS,
    FEATURES,
    FLAGS,
    HISTORY_FILE_COLUMNS,
    RECORD_FLAGS,
    RECORD_SENSORS,
)

START = datetime(2024, 3, 8)
_TIME = pa.timestamp("us")
_WHOLE = pa.int64()
_NUMBER = pa.float64()
_TEXT = pa.string()
_NODE_TYPE = pa.struct(
    {
        "tree": pa.int32(),
        "node": pa.int32(),
        "feature": _TEXT,
        "threshold": pa.float32(),
    }
    | dict.fromkeys(["yes_node", "no_node", "missing_node"], pa.int32())
    | dict.fromkeys(["leaf", "gain", "cover"], _NUMBER)
)
_KEY_COLUMNS = {"datetime": _TIME, "machineid": _WHOLE}
_TABLE_SCHEMAS = {
    "telemetry": _KEY_COLUMNS
    | dict.fromkeys(["volt", "rotate", "pressure", "vibration"], _NUMBER),
    "machines": {"machineid": _WHOLE, "model": _TEXT, "age": _NUMBER},
    "machine_errors": _KEY_COLUMNS | {"errorid": _TEXT},
    "maint": _KEY_COLUMNS | {"comp": _TEXT},
    "failures": _KEY_COLUMNS | {"failure": _TEXT},
    "delivery_lines": {
        "file_id": _WHOLE,
        "line_no": _WHOLE,
        "target_table": _TEXT,
        "line_text": _TEXT,
    },
    "history_files": {"file_name": _TEXT, "file_text": _TEXT},
    "sensor_messages": {
        "msg_offset": _WHOLE,
        "received_at": _TIME,
        "msg_key": _TEXT,
        "msg_value": _TEXT,
    },
    **dict.fromkeys(
        ["model_files", "retrained_model_files"],
        {"file_name": _TEXT, "nodes": pa.list_(_NODE_TYPE)},
    ),
}


def write_tables(output_dir: Path, rows_by_table: Mapping[str, Sequence[tuple]]) -> str:
    """Write all ten tables as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    output_dir.mkdir(exist_ok=True)
    for name, columns in _TABLE_SCHEMAS.items():
        batch = pa.RecordBatch.from_struct_array(
            pa.array(rows_by_table.get(name, []), pa.struct(columns))
        )
        pq.write_table(pa.table(batch), output_dir / f"{name}.parquet")
    return str(output_dir)


def generate_tables() -> dict[str, list[tuple]]:
    rng = Random(11)
    telemetry = _generate_telemetry(rng)
    tables = {
        "telemetry": telemetry,
        "machines": _generate_machines(),
        "machine_errors": _generate_events(rng, telemetry, ERRORS, 40),
        "maint": _generate_events(rng, telemetry, COMPONENTS, 30),
        "failures": [
            row
            for row in _generate_events(rng, telemetry, COMPONENTS, 4)
            if row[1] != 5
        ],
        "delivery_lines": _generate_delivery_lines(),
        "history_files": _generate_history_files(rng),
        "sensor_messages": _generate_messages(rng),
        "model_files": _generate_model_files(rng),
    }
    tables["failures"] += [
        (at_hour(150), 2, "comp1"),
        (at_hour(150), 2, "comp3"),
        (at_hour(3), 4, "comp2"),
    ]
    shuffled = {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
    return shuffled | {
        "retrained_model_files": _generate_retrained_model_files(
            rng, dict(tables["model_files"])
        )
    }


def at_hour(hours: float) -> datetime:
    return START + timedelta(hours=hours)


def _generate_sensor_values(rng: Random) -> list[float]:
    return [round(rng.gauss(50, 10), 3) for _ in range(4)]


def _generate_telemetry(rng: Random) -> list[tuple]:
    rows = [
        (at_hour(step / 6), 1, *_generate_sensor_values(rng))
        for step in range(560)
        if not 200 < step < 290
    ]
    rows += [(at_hour(20), 1, 1.5, 2.5, 3.5, 4.5)] * 120 + [
        (at_hour(32), 1, *_generate_sensor_values(rng)) for _ in range(30)
    ]
    for machine_id, count in {2: 230, 3: 35, 4: 36, 6: 50, 7: 60}.items():
        rows += [
            (at_hour(step), machine_id, *_generate_sensor_values(rng))
            for step in range(count)
            if not 160 < step < 200
        ]
    rows += [
        (
            at_hour(step),
            5,
            1e9 if step == 20 else 0.1,
            0.0,
            *_generate_sensor_values(rng)[:2],
        )
        for step in range(90)
    ]
    for step, edge_value in enumerate([None, nan, inf, -inf, -999.0, 9999.0]):
        rows += [
            (at_hour(90), 2, edge_value, 1.0, 2.0, 3.0),
            (at_hour(60 + 5 * step), 1, 1.0, 2.0, edge_value, edge_value),
        ]
    rows += [
        (None, 2, 1.0, 2.0, 3.0, 4.0),
        (at_hour(1), None, 1.0, 2.0, 3.0, 4.0),
        (None,) * 6,
    ] * 2
    return [*rows, (datetime(1969, 12, 31, 23, 59, 59, 999_999), 5, 1.0, 2.0, 3.0, 4.0)]


def _generate_machines() -> list[tuple]:
    conflicting = [
        (2, "model1", 4.0),
        (2, "Model1", 4.0),
        (2, None, nan),
        (3, None, None),
        (4, 'big, "new"', -1.0),
    ]
    return [
        *[(1, "rig", 7.5)] * 2,
        *conflicting,
        (5, " model1", 2000.0),
        (9, "idle", 0.0),
        (None, "ghost", 1.0),
    ]


def _generate_events(
    rng: Random, telemetry: list[tuple], event_codes: Sequence[str], count: int
) -> list[tuple]:
    join_keys = sorted({row[:2] for row in telemetry if None not in row[:2]})
    rows = [(*key, rng.choice(event_codes)) for key in rng.sample(join_keys, count)] + [
        (at_hour(20), 1, event_codes[1])
    ]
    code = event_codes[0]
    malformed_codes = [
        "",
        None,
        code.upper(),
        f" {code}",
        f"{code}\r",
        f"{code}\n",
        f'"{code}"',
        f"{code},x",
        "error5",
    ]
    unmatched = [
        (None, 2, code),
        (at_hour(5), None, code),
        (at_hour(5.01), 2, code),
        (at_hour(5), 6, code),
    ]
    return (
        rows
        + rows[-3:]
        + [(at_hour(40), 2, text) for text in malformed_codes]
        + unmatched
    )


def make_delivery_rows(file_id: int, table: str, *lines: str) -> list[tuple]:
    return [
        (file_id, line_no, table, text)
        for line_no, text in enumerate(["any, header", *lines], 1)
    ]


def _generate_delivery_lines() -> list[tuple]:
    return [
        *make_delivery_rows(
            1,
            "telemetry",
            *(f"{at_hour(step)},2,1,2.5,-3e1,NaN" for step in (230, 231, 231, 229)),
            ",2,1,2,3,4",
        ),
        *make_delivery_rows(
            2,
            "telemetry",
            f'"{at_hour(231)}","2","","5","6","7"',
            f"{at_hour(35)},3,1,2,3,4",
            f"{at_hour(1)},,,,,",
        ),
        *make_delivery_rows(
            3,
            "telemetry",
            f"{at_hour(232)},2,1,2,3,4",
            "2024-02-30 00:00:00,2,1,2,3,4",
            "",
            "a,b",
        ),
        *make_delivery_rows(4, "machines", '7,"new, ""improved""",', "2,model1,4"),
        *make_delivery_rows(
            5,
            "failures",
            f"{at_hour(90)},1,comp4",
            f"{at_hour(150)},2,comp1",
            f"{at_hour(50)},7,comp2",
        ),
        *make_delivery_rows(
            6, "maint", f"{at_hour(225)},2,comp2", f"{at_hour(50)}.25,5,comp9"
        ),
        *make_delivery_rows(7, "machine_errors"),
        *make_delivery_rows(
            8,
            "machine_errors",
            f"{at_hour(9)},5,{'x' * 51}",
            f'{at_hour(9)},5,err"or1',
            f"{at_hour(9)},five,error1",
        ),
    ]


def _generate_history_files(rng: Random) -> list[tuple]:
    def generate_csv_lines(count: int, column_order: slice = slice(None)) -> list[str]:
        rows = [
            [
                tick,
                *_generate_sensor_values(rng),
                *(int(rng.random() < 0.006) for _ in FLAGS),
            ]
            for tick in range(count)
        ]
        return [
            ",".join(map(str, row[column_order]))
            for row in [HISTORY_FILE_COLUMNS, *rows]
        ]

    edge_case_lines = [
        "",
        "7,1.5",
        "8,1,2,3,4,2,+1,01,-1",
        "9,,2,3,4",
        "9,high,2,3,4",
        "9.0,1,2,3,4",
        "9,1e999",
        f"9{',1' * 12},x",
    ]
    return [
        ("machine_10.csv", "\n".join(generate_csv_lines(420)) + "\n"),
        (
            "machine_011.csv",
            "\r\n".join(generate_csv_lines(60, slice(None, None, -1))) + "\r\n",
        ),
        ("machine_12.csv", "\n".join(generate_csv_lines(40) + edge_case_lines)),
        ("machine_13.csv", "volt,note,volt,Time\n1,any,2,3\n1\n"),
        ("machine_14.csv", ""),
        ("machine_15.csv", "time,volt\n"),
        ("machine_16.csv.bak", "\n".join(generate_csv_lines(40))),
        ("machine_x.csv", "\n".join(generate_csv_lines(40))),
    ]


def make_message_json(
    machine: str = "Machine1", instant: datetime | str = START, tick: int = 1, **fields
) -> str:
    instant = f"{instant.isoformat()}Z" if isinstance(instant, datetime) else instant
    defaults = dict.fromkeys(RECORD_SENSORS, 1.5) | dict.fromkeys(RECORD_FLAGS, False)
    return json.dumps(
        {"machine": machine, "instant": instant, "tick": tick} | defaults | fields,
        separators=(",", ":"),
    )


def _generate_messages(rng: Random) -> list[tuple]:
    def make_message(
        machine: str, arrival_sec: float, event_sec: float, tick: int, **extra_fields
    ) -> tuple:
        values = dict(zip(RECORD_SENSORS, _generate_sensor_values(rng))) | {
            flag: rng.random() < 0.03 for flag in RECORD_FLAGS
        }
        return (
            arrival_sec,
            machine,
            make_message_json(
                machine,
                START + timedelta(seconds=event_sec),
                tick,
                **values,
                **extra_fields,
            ),
        )

    rows = [
        make_message("Machine1", tick / 20, tick / 20, tick) for tick in range(1, 260)
    ]
    rows += [make_message("Machine1", 5, 5, 100)] * 70 + [
        make_message("Machine1", 14, 14.0009 - n / 1e6, 260) for n in range(50)
    ]
    rows += [
        make_message("Machine1", tick, tick - rng.choice([0, 0, 9, 50]), tick)
        for tick in range(261, 420)
    ]
    for tick in range(1, 130):
        event_sec = 5 * tick + (300 if tick > 70 else 0)
        rows += [
            make_message(
                "Machine2", event_sec + rng.choice([0, 0, 0, 0, 12]), event_sec, tick
            )
        ] * rng.choice([1, 1, 2])
    rows += [make_message("Machine3", 5 * tick, 5 * tick, tick) for tick in range(35)]
    rows += [
        make_message("Machine4", 5 * tick, 5 * tick, tick + 500) for tick in range(36)
    ]
    rows += [
        make_message("Machine5", 3 * tick, 3 * tick + (90 if tick == 50 else 0), tick)
        for tick in range(100)
    ]
    rows += [
        make_message(
            'Mühle "6"', 2 * tick, tick // 2 + tick % 2 / 1e6, tick, prediction=0.25
        )
        for tick in range(90)
    ]
    valid_json = make_message_json("Machine2", note={"machine": 1})
    invalid_payloads = [
        None,
        "",
        "[1]",
        valid_json[:-9],
        valid_json + "}",
        valid_json.replace("1.5", '"1.5"'),
        valid_json.replace("tick", "Tick"),
    ]
    rows += [
        (30, None, valid_json),
        *(
            (40, "Machine2", payload)
            for payload in [*invalid_payloads, valid_json.replace("03-08", "02-30")]
        ),
    ]
    rows.sort(key=lambda row: row[0])
    return [
        (
            7 * index,
            START + timedelta(seconds=arrival_sec + rng.choice([0, 0, 0.5, 6])),
            key,
            payload,
        )
        for index, (arrival_sec, key, payload) in enumerate(rows)
    ]


def generate_model(rng: Random, num_trees: int = 3) -> list[tuple]:
    def build_subtree(tree: int, node: int) -> list[tuple]:
        if node > 30 or (node > 2 and rng.random() < 0.3):
            return [(tree, node, *[None] * 5, rng.gauss(0, 1), None, rng.uniform(1, 9))]
        feature = rng.choice(FEATURES)
        children = rng.sample([2 * node + 1, 2 * node + 2], 2)
        threshold = rng.randint(8, 12) if "std" in feature else rng.randint(47, 53)
        split = (
            tree,
            node,
            feature,
            threshold,
            *children,
            rng.choice(children),
            None,
            rng.uniform(1, 9),
            20.0,
        )
        return [
            split,
            *build_subtree(tree, children[0]),
            *build_subtree(tree, children[1]),
        ]

    nodes = [node for tree in range(num_trees) for node in build_subtree(tree, 0)]
    return rng.sample(nodes, len(nodes))


def _generate_model_files(rng: Random) -> list[tuple]:
    file_names = [
        "Machine1.model",
        "Machine2.model",
        "Machine3.model",
        "machine7.model",
        "Machine7.model.bak",
    ]
    single_leaf_model = [(0, 0, *[None] * 5, 0.75, None, 1.0)]
    return [
        *((name, generate_model(rng)) for name in file_names),
        ("Machine4.model", []),
        ("Machine5.model", single_leaf_model),
    ]


def _generate_retrained_model_files(
    rng: Random, deployed: dict[str, list]
) -> list[tuple]:
    always_negative_model = [(0, 0, *[None] * 5, -2.0, None, 1.0)]
    file_names = [
        "Machine2.model",
        "Machine3.model",
        ".model",
        "_a/b: 100%+*.model",
        "Machine1.model.tmp",
    ]
    unchanged = [("Machine1.model", deployed["Machine1.model"]), ("Machine9.model", [])]
    return [
        *((name, generate_model(rng)) for name in file_names),
        *unchanged,
        ("Machine5.model", always_negative_model),
    ]
