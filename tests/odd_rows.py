"""Edge-case rows for testing boundary conditions. All rows, including the corrupted text, are synthetic."""

import math
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

NAN = math.nan
BASE_TIME = datetime(2021, 6, 30, 22, tzinfo=UTC)


def format_timestamp(seconds: float) -> str:
    return f"{BASE_TIME + timedelta(seconds=seconds):%Y-%m-%d %H:%M:%S.%f}"


def make_adsb_message(address: str | None, seconds: int, **columns) -> dict:
    timestamp = f"{BASE_TIME + timedelta(seconds=seconds):%d-%b-%Y %H:%M:%S}"
    return {"frn80_address": address, "frn73_time": timestamp} | columns


def make_radar_plot(
    address: str | None, seconds: float, climb_rate: float | None
) -> dict:
    return {
        "mode_s_hex": address,
        "datetime_utc": format_timestamp(seconds),
        "climb_rate_calc": climb_rate,
    }


def make_adsb_turnaround(address: str, start: int, duration: int) -> list[dict]:
    return [
        make_adsb_message(address, second)
        for second in (*range(start, start + duration, 3600), start + duration)
    ]


def make_radar_turnaround(address: str, start: float, duration: float) -> list[dict]:
    return [
        make_radar_plot(address, start, -500.0),
        make_radar_plot(address, start + duration, 800.0),
    ]


def _file(name: str, *lines: str) -> list[dict]:
    return [{"file_name": name, "line_text": line} for line in lines]


_INVALID_TIMESTAMPS = (
    "2021-02-29 10:00:00",
    "2021-03-01 24:00:00",
    "2021-03-01 10:00:60",
    "2021-03-01 10:00:00\n",
)
_INVALID_POSITIONAL_TIMESTAMPS = (
    "31-Apr-2021 10:00:00",
    "05-mar-2021 14:07:09",
    "05-Mar-2021 14:07",
    "05-n,F-2021 14:07:09",
)
_MODEL_ROWS = [
    {},
    {"turnaroundtime_s": NAN, "seats": 100.0},
    {
        "turnaroundtime_s": 8000.0,
        "seats": NAN,
        "mode_s_hex": "",
        "callsign": "Unknown",
        "haul_type": "Unknown",
    },
    {"turnaroundtime_s": 900.0, "temp_c": -0.0},
    {
        "turnaroundtime_s": 3000.0,
        "callsign": "\U0001d400",
        "start_datetime": "2021-03-14 02:30:59.999999",
    },
    {
        "turnaroundtime_s": 3000.0,
        "callsign": "Ａ",
        "start_datetime": "2021-11-07 04:00:00",
        "end_datetime": "no",
    },
]

EDGE_CASE_ROWS = {
    "adsb_messages": [
        *make_adsb_turnaround("LOSER", 0, 1000),
        *make_adsb_turnaround("LOSER", 4700, 2000),
        *make_adsb_turnaround("STRICT", 0, 1000),
        *make_adsb_turnaround("", 0, 1000),
        *make_adsb_turnaround("USEDUP", 0, 900),
        *make_adsb_turnaround("USEDUP", 4600, 3000),
        *make_adsb_turnaround("DAY", 0, 86_400),
        *make_adsb_turnaround("DAY+1", 0, 86_401),
        *make_adsb_turnaround("SHORT", 0, 899),
        *(
            make_adsb_message("COPIES", second, frn140_height=NAN)
            for second in (0, 0, 1000, 1000, 1000, 4601)
        ),
        make_adsb_message("COPIES", 2000, frn145_flight_level=0.0),
        make_adsb_message(None, 0),
        {
            "frn80_address": "SIGNS",
            "frn73_time": "05\nMar\U0001d4002021T14:07:09 and more",
        },
        *(
            {"frn80_address": "BAD", "frn73_time": text}
            for text in _INVALID_POSITIONAL_TIMESTAMPS
        ),
    ],
    "radar_plots": [
        *make_radar_turnaround("LOSER", 1500, 1000),
        *make_radar_turnaround("LOSER", 3000, 2000.000001),
        *make_radar_turnaround("STRICT", 3600, 1000),
        *make_radar_turnaround("", -3599.999999, 7000),
        *make_radar_turnaround("USEDUP", 2000, 7000),
        *make_radar_turnaround("DAY", 0.1, 86_400),
        *make_radar_turnaround("SHORT", 0, 899.999999),
        *(
            make_radar_plot("LEVEL", second, rate)
            for second, rate in ((0, -4.0), (50, -0.0), (60, NAN), (2000, 6.0))
        ),
        *(
            make_radar_plot("TIE", second, rate)
            for second, rate in ((0, 5.0), (0, -5.0), (1000, math.inf), (1000, -5.0))
        ),
        *(
            {"mode_s_hex": "BAD", "datetime_utc": text, "climb_rate_calc": 1.0}
            for text in _INVALID_TIMESTAMPS
        ),
    ],
    "flight_plans": [
        {},
        {
            "callsign": "ZZZ",
            "milcivil": "C",
            "route_grex": "",
            "scs": "1255",
            "origin": "",
            "dest": "EG",
        },
        {
            "callsign": "ZZZ٣",
            "milcivil": "M",
            "route_grex": ' a,"b"\r\n\\" \r] ',
            "scs": "25.5",
            "origin": "NA",
        },
        {"callsign": "NULL", "milcivil": "C", "origin": "POLE", "dest": "ZERO"},
        {
            "callsign": "ZZZ1",
            "origin": "ZERO",
            "dest": "ZERO",
            "mode_s_hex": "LOSER",
            "off_block_utc": format_timestamp(0),
        },
        {
            "callsign": "ZZZ2",
            "origin": "ZERO",
            "dest": "NINE",
            "mode_s_hex": "LOSER",
            "off_block_utc": format_timestamp(0),
        },
        {
            "callsign": "ZZZ3",
            "dest": "FAR",
            "mode_s_hex": "LOSER",
            "off_block_utc": format_timestamp(91_100.5),
        },
        {
            "callsign": "ZZZ4",
            "origin": "ZERO",
            "dest": "LOST",
            "mode_s_hex": "",
            "off_block_utc": format_timestamp(86_400),
        },
    ],
    "airports": [
        {"icao_code": code, "latitude_deg": latitude, "longitude_deg": longitude}
        for code, latitude, longitude in (
            ("ZERO", 0.0, 0.0),
            ("NINE", 0.0, 9.0),
            ("POLE", 90.5, 0.0),
            ("FAR", 0.0, math.inf),
            ("LOST", NAN, 1.0),
            ("LOST", 1.0, 1.0),
        )
    ],
    "weather_reports": [
        {},
        {
            "datetime": format_timestamp(0),
            "windspeed_kts": NAN,
            "base_viz_m": "1e3",
            "temp_c": NAN,
        },
        {"datetime": format_timestamp(0), "windspeed_kts": 49.9, "base_viz_m": "+.5"},
        {"datetime": format_timestamp(0.5), "base_viz_m": "7"},
        *(
            {"base_viz_m": text}
            for text in (" 800", "800\n", "NaN", "Infinity", "5d", "")
        ),
    ],
    "radar_file_lines": [
        *_file(
            "odd +1%.csv",
            "",
            'site,"mode_s_hex",flight_level',
            '" a ",000058',
            '"",NA,1e2',
            "a,b,1,",
            "a,b, 1",
        ),
        *_file("no numbers.csv", "site", "site", 'say "hi"', " ", '"open'),
        *_file("only a header.csv", "site"),
    ],
    "feature_file_lines": _file(
        "odd.csv", ",PAX,pax,a.b,file_name", "0,1,2,3,4", "1,x,None", '2,,"3"', "3,,inf"
    ),
    "model_train": _MODEL_ROWS,
    "model_test": _MODEL_ROWS,
    "saved_networks": [],
}


def write_with_edge_cases(source_dir: Path, target_dir: Path) -> None:
    for name, rows in EDGE_CASE_ROWS.items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        rows_with_ids = [row | {"row_id": 10**12 + i} for i, row in enumerate(rows)]
        table = pa.concat_tables(
            [table, pa.Table.from_pylist(rows_with_ids, table.schema)]
        )
        pq.write_table(
            table.take(np.random.default_rng(0).permutation(len(table))),
            target_dir / f"{name}.parquet",
        )
