import datetime as dt

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tidemark import storage
from tidemark.sources import client_rows as C
from tidemark.versioned import VersionedTable, WriteRejectedError

UTC = dt.timezone.utc
ROWS = [
    (2**53 + 1, 7, "", dt.datetime(2024, 3, 31, 1, 30, 0, 123457, UTC), dt.date(2024, 2, 29), 1.5),
    (None, None, None, None, None, None),
    (-1, 0, "None", dt.datetime(1969, 12, 31, 23, 59, 59, 999999, UTC), dt.date(1900, 1, 1), 2.0),
]
NAMES = ["id", "berth", "note", "seen_at", "day", "tons"]


@pytest.fixture
def table(spark):
    table = VersionedTable(spark, storage.run_folder(spark, "clients"))
    table.create(spark.createDataFrame([], "id bigint, berth int, note string, seen_at timestamp, day date, tons double"))
    return table


def stored(table, version=None):
    rows = table.read(version).selectExpr("id", "berth", "note", "unix_micros(seen_at)", "day", "tons").collect()
    return sorted(map(tuple, rows), key=repr)


def test_three_forms_give_equal_rows(table):
    frame = pd.DataFrame({c: pd.Series([r[i] for r in ROWS], dtype=object) for i, c in reversed(list(enumerate(NAMES)))})
    frame["seen_at"] = pd.to_datetime(frame["seen_at"], utc=True)
    C.append_literals(table, ROWS)
    once = stored(table)
    assert once[-1][:1] != (None,) or len(once) == 3
    micros = [None if r[3] is None else (r[3] - dt.datetime(1970, 1, 1, tzinfo=UTC)) // dt.timedelta(microseconds=1) for r in ROWS]
    assert once == sorted([(*r[:3], m, *r[4:]) for r, m in zip(ROWS, micros, strict=True)], key=repr)
    C.append_frame(table, frame)
    C.append_columns(table, pa.Table.from_pandas(frame, preserve_index=False))
    assert stored(table) == sorted(once * 3, key=repr)


def test_what_does_not_fit_changes_nothing(table):
    refused = [
        lambda: C.append_literals(table, [ROWS[0], ROWS[0][:5]]),
        lambda: C.append_literals(table, [(*ROWS[0], 1)]),
        lambda: C.append_literals(table, [("1", *ROWS[0][1:])]),
        lambda: C.append_frame(table, pd.DataFrame({"id": [1], "colour": ["red"]})),
        lambda: C.append_frame(table, pd.DataFrame({"id": [1.5, np.nan]})),
        lambda: C.append_columns(table, pa.table({"berth": pa.array([2**40])})),
        lambda: C.append_columns(table, pa.table({"note": pa.array([5])})),
        lambda: C.append_columns(table, pa.table({"day": pa.array([dt.datetime(2024, 1, 1, 5)])})),
    ]
    for append in refused:
        with pytest.raises(WriteRejectedError):
            append()
    assert table.latest_version() == 0
    C.append_frame(table, pd.DataFrame({"berth": [1.0, np.nan]}))
    assert stored(table) == [(None, 1, None, None, None, None), (None,) * 6]
