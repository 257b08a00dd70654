"""Write small landed observation files (82 fields, ';', header) for stream tests."""

from __future__ import annotations

import os

from synopflow.schema import COLUMN_NAMES, HEADER_LINE


def observation_line(values: dict[str, str]) -> str:
    return ";".join(values.get(name, "") for name in COLUMN_NAMES)


def write_landed_file(folder: str, name: str, rows: list[dict[str, str]], mtime: float) -> str:
    """Land one headed file of observation rows with a given modification time.

    The file is written under a hidden name (file streams skip names starting
    with a dot), given its time, and only then renamed into place, so a stream
    never lists it half-written or with the wrong time.
    """
    os.makedirs(folder, exist_ok=True)
    hidden = os.path.join(folder, "." + name)
    path = os.path.join(folder, name)
    with open(hidden, "w", encoding="utf-8") as handle:
        handle.write(HEADER_LINE + "\n")
        for row in rows:
            handle.write(observation_line(row) + "\n")
    os.utime(hidden, (mtime, mtime))
    os.replace(hidden, path)
    return path


def obs(time: str, kelvin: str, station: str = "07005", department: str = "Somme") -> dict[str, str]:
    return {"station_id": station, "observed_at_raw": time, "temperature_k": kelvin, "department_name": department}


# Files of the late-data case: one micro-batch each, strictly increasing times.
LATE_DATA_FILES = [
    [obs("2023-03-01T06:00:00Z", "280"), obs("2023-03-01T18:00:00Z", "282"), obs("junk", "1")],
    [obs("2023-03-02T01:00:00Z", "284"), obs("2023-03-01T21:00:00Z", "287")],
    [obs("2023-03-02T12:00:00Z", "286")],
    [obs("2023-03-03T06:00:00Z", "290")],
    [obs("2023-03-01T09:00:00Z", "400"), obs("2023-03-03T09:00:00Z", "292")],
]


def write_late_data(folder: str, base_mtime: float = 1_700_000_000.0) -> list[str]:
    return [
        write_landed_file(folder, f"part_{i:02d}.csv", rows, base_mtime + 10 * i)
        for i, rows in enumerate(LATE_DATA_FILES)
    ]
