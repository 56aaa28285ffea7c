"""Generators for a small edge-case dataset. All names and values are synthetic and deliberately corrupted."""

import json
import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

from mastwatch.schema import EXPORT_COLUMNS, EXPORT_FIELDS, KPI_COLUMNS
from tests.support import (
    HEADER,
    INF,
    NAN,
    csv_line,
    date_text,
    make_deliveries,
    with_ingest_metadata,
    write_part,
)

START = datetime(2024, 5, 27, tzinfo=timezone.utc)
DAYS = 56
GOVERNORATES = ["Valmerrak", "Valmerrak", "Été", "valmerrak "]
BAD_DATES = [
    None,
    "",
    "6-3-2024",
    "2024-06-03",
    "06-31-2024",
    "06-03-2024 ",
    "06-03-2024\n",
    "٠٦-03-2024",
    "01-01-0000",
]
BAD_COORDINATES = [
    (None, None),
    (NAN, 10.0),
    (36.0, None),
    (0.0, 0.0),
    (95.0, 10.0),
    (36.0, -INF),
    (-90.0, 180.0),
    (5.0, -175.0),
]


def make_edge_case_readings(seed: int = 0) -> list[dict]:
    """Generate eight weeks of readings for twelve cells. A third of the cells share a name, and some rows are resent or corrected."""
    rng, rows = random.Random(seed), []

    def maybe_corrupt(default, *edge_cases, probability=0.03):
        return rng.choice(edge_cases) if rng.random() < probability else default

    for cell in range(12):
        site = cell // 2
        for day in range(rng.randrange(4), DAYS - 9 * (cell == 5)):
            if rng.random() < 0.04 or (day == 20 and site % 4 == 2):
                continue
            base_load = (
                (35 + 5 * cell) * (1 + 0.15 * (day % 7 > 4)) * rng.uniform(0.9, 1.1)
            )
            latitude, longitude = maybe_corrupt(
                (36.5 + 0.011 * site, 10.0 + 0.012 * site),
                *BAD_COORDINATES,
                probability=0.08,
            )
            row = {
                **{
                    name: maybe_corrupt(
                        round(base_load * rng.random(), 2), None, NAN, INF, 0.0
                    )
                    for name in KPI_COLUMNS
                },
                "received_at": START
                + timedelta(
                    days=day + maybe_corrupt(1, 2, 15, probability=0.1),
                    hours=rng.choice([0, 23]),
                ),
                "date_text": maybe_corrupt(date_text(day, START.date()), *BAD_DATES),
                "enodeb_name": maybe_corrupt(f"ENB_{site}", None, "", f"enb_{site}"),
                "cell_name": maybe_corrupt(
                    "CELL_0" if cell % 3 == 0 else f"S{site}_L8{'AB'[cell % 2]}",
                    None,
                    "خلية",
                    "𝒜",
                    "",
                ),
                "local_cell_id": maybe_corrupt(float(cell % 2), None, NAN, INF),
                "governorate": maybe_corrupt(GOVERNORATES[site % 4], None, "Tiny"),
                "frequency_band": maybe_corrupt(
                    3.0 if day < 30 else 7.0, None, NAN, 20.0
                ),
                "dl_earfcn": 1300.0,
                "dl_bandwidth": maybe_corrupt("20MHz", None),
                "tx_rx_mode": "2T2R",
                "duplex_mode": maybe_corrupt("FDD", "TDD", None),
                "integrity": maybe_corrupt("100%", "97%", None),
                "latitude": latitude,
                "longitude": longitude,
                "prb_load_dl": maybe_corrupt(
                    50.0 if cell == 1 else round(base_load, 1),
                    None,
                    NAN,
                    -INF,
                    -1.0,
                    655.35,
                ),
                "avg_users": maybe_corrupt(
                    round(base_load / 3, 2), None, NAN, 0.5, 300.0
                ),
                "rrc_sr": 99.9,
                "s1_sr": None,
            }
            rows.append(row)
            if rng.random() < 0.06:
                correction = rng.choice(
                    [{}, {}, {"avg_ta": 1.5}, {"prb_load_dl": 12.5}]
                )
                rows.append(
                    {
                        **row,
                        "received_at": row["received_at"]
                        + timedelta(rng.choice([0, 9])),
                        **correction,
                    }
                )
    rng.shuffle(rows)
    return with_ingest_metadata(rows)


def make_edge_case_files(seed: int = 0) -> list[tuple]:
    rng = random.Random(seed)

    def make_line() -> str:
        return csv_line(
            date_text=rng.choice(
                [date_text(rng.randrange(12), date(2024, 7, 14))] * 9
                + ["7-18-2024", ""]
            ),
            enodeb_name=rng.choice(["ENB_0", "ENB_1", '"ENB,2"', ""]),
            cell_name=rng.choice(
                [
                    "CELL_0",
                    "CELL_0",
                    "A",
                    " A",
                    '"B ""x"", y"',
                    'C"',
                    "é",
                    "D",
                    "E",
                    "F",
                    '""',
                ]
            ),
            local_cell_id=rng.choice(["0", "1", "1.0", "NaN"]),
            latitude=rng.choice(["36.5", "36.5", "", "NaN", "-91", "N/A"]),
            longitude=rng.choice(["10", " 1e1 ", "Inf", ""]),
            avg_users=rng.choice(["3", "5d", "0x10", "Infinity", ".5", "+2."]),
            prb_load_dl=rng.choice(
                [rng.randrange(100)] * 5 + ["97%", '"1,5"', "-Inf", '"42"']
            ),
        )

    def make_body(num_lines: int, line_ending: str = "\n") -> bytes:
        lines = [
            HEADER,
            *(
                rng.choice(
                    [make_line()] * 12
                    + [HEADER, " \t\xa0", make_line() + ",x", make_line()[:30]]
                )
                for _ in range(num_lines)
            ),
        ]
        return line_ending.join(lines).encode()

    duplicate_body = make_body(20)
    bodies = [
        make_body(150),
        duplicate_body,
        duplicate_body,
        *(
            make_body(8, line_ending)
            for line_ending in ("\r\n", "\r", "\x0b", "\x1c", "\x85", "\u2029")
        ),
    ]
    bodies += [
        b"",
        b" \n",
        HEADER.encode(),
        f"{HEADER}\n{HEADER}".encode(),
        make_line().encode(),
        b"\xef\xbb\xbf" + make_body(3),
    ]
    return make_deliveries([*bodies, make_body(3) + b"\xe9", HEADER.encode("utf-16")])


def make_edge_case_documents() -> list[tuple]:
    base_doc = {
        field.header: 1.5 if field.type == "double" else "text"
        for field in EXPORT_FIELDS
    }
    base_doc |= {
        "Date": "2024-03-25T00:00:00.000Z",
        "location": {"lat": 36, "lon": 10.25},
    }
    load_header = EXPORT_FIELDS[EXPORT_COLUMNS.index("prb_load_dl")].header
    overrides = [
        {},
        {},
        *(
            {"Date": value}
            for value in (
                None,
                "2024-03-26",
                "2024-03-26T00:30:00+01:00",
                "03-26-2024",
                "2024-02-30",
                20240326,
            )
        ),
        *(
            {"location": value}
            for value in (
                None,
                "36,10",
                [36, 10],
                {"lat": 91, "lon": 0},
                {"lat": "36", "lon": 10},
                {},
            )
        ),
        {"location": {"lat": -90, "lon": 180}, load_header: "12"},
        {load_header: NAN},
        {load_header: 7, "é.x ": True, "list": [1]},
    ]
    payloads = [json.dumps(base_doc | override) for override in overrides]
    payloads += [
        "{}",
        "[]",
        "",
        "null",
        payloads[0][:90],
        payloads[0] + "x",
        '{"a": 1,}',
        '{"a": 1, "a": "again"}',
    ]
    return [(doc_id, START, payload) for doc_id, payload in enumerate(payloads)]


def make_edge_case_views() -> list[dict]:
    noon = START + timedelta(days=10, hours=12)
    views = [
        {},
        {"west": 10.0, "south": 36.5, "east": 10.024, "north": 36.522},
        {"west": 10.0, "south": 36.5, "east": 10.0, "north": 36.5, "time_to": noon},
        {"west": 170.0, "east": -170.0},
        {"west": 10.02, "east": 10.01, "time_from": noon},
        {"west": 10.02},
        {"west": -500.0, "east": INF, "north": 0.0},
        {"south": 40.0, "north": 30.0},
        {"time_from": noon, "time_to": START},
        {"time_from": START + timedelta(5), "time_to": START + timedelta(5)},
    ]
    return [{"view_id": view_id, **view} for view_id, view in enumerate(views)]


def make_edge_case_run_log(seed: int = 0) -> dict[str, list]:
    """Generate log tables for sixty model runs, with row counts skewed towards the first forecaster and the first detector."""
    rng = random.Random(seed)
    tables = {
        "model_runs": [],
        "run_metrics": [],
        "run_forecasts": [],
        "run_scores": [],
    }
    models = ["arima", "sarima", "additive", "lstm", "iforest", "autoencoder"]
    for run_id in range(64):
        model = models[run_id % 6]
        started_at = START + timedelta(rng.randrange(3))
        params = [
            {
                "name": rng.choice(["p", "q", None]),
                "value": rng.choice(["1", "1.0", None]),
            }
            for _ in range(run_id % 5)
        ]
        if run_id < 60:
            status = (
                "FINISHED"
                if run_id < 12
                else rng.choice(["FINISHED"] * 4 + ["FAILED", "finished"])
            )
            model_and_governorate = (
                None if run_id == 19 else model,
                rng.choice([*GOVERNORATES, None]),
            )
            tables["model_runs"].append(
                (
                    run_id,
                    *model_and_governorate,
                    status,
                    started_at,
                    None,
                    params if run_id % 7 else None,
                )
            )
        for _ in range(400 if run_id == 3 else rng.randrange(12)):
            step = rng.randrange(300 if run_id == 3 else 5)
            value = rng.choice([0.1, 0.2, 0.3, NAN, None])
            tables["run_metrics"].append(
                (
                    run_id,
                    rng.choice(["loss", "val_loss", "aic"]),
                    step,
                    value,
                    started_at + timedelta(rng.randrange(2)),
                )
            )
        if run_id % 6 < 4:
            days = rng.sample(
                range(DAYS + 5), DAYS if run_id == 0 else rng.randrange(8)
            )
            rows = [
                (
                    run_id,
                    START.date() + timedelta(day),
                    rng.choice([15.0, 20.0, 25.0, NAN, None]),
                )
                for day in days
            ]
            tables["run_forecasts"] += rows + rows[:2]
        else:
            scored_row_ids = rng.sample(
                range(1, 720 if run_id == 4 else 90),
                500 if run_id == 4 else rng.randrange(45),
            )
            rows = [
                (run_id, row_id, rng.choice([0.5, 0.5, 0.9, rng.random(), NAN, None]))
                for row_id in scored_row_ids
            ]
            tables["run_scores"] += rows + rows[:3]
    return tables


def write_edge_case_tables(base_dir: Path) -> None:
    tables = {
        "cell_kpis": make_edge_case_readings(),
        "kpi_files": make_edge_case_files(),
        "kpi_documents": make_edge_case_documents(),
        "map_views": make_edge_case_views(),
    }
    for table_name, rows in (tables | make_edge_case_run_log()).items():
        write_part(base_dir, table_name, rows[::2])
        write_part(base_dir, table_name, rows[1::2])
