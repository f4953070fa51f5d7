"""The smallest test tables, extended with schema-valid edge-case rows.

All added rows are synthetic, and many are deliberately corrupted.
"""

from __future__ import annotations

from datetime import datetime
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shelfrank.sources.click_schema import SHARD_FIELDS
from tests.support import get_data_folder

LARGE_ID = 2**62
# In code point order the first sorts before the second; in UTF-16 order it does not.
HIGH_CODE_POINT_CHARS = ("～", "\U0001f600")


def make_shard_line(**overrides: str) -> str:
    """Build a click-log line from valid defaults and the given field overrides."""
    defaults = {
        "log_date": "2024-03-05",
        "pid": "7",
        "catid1": "-1",
        "catid2": "-1",
        "catid3": "-1",
    }
    return "|".join((defaults | overrides).get(name, "0") for name in SHARD_FIELDS)


def _make_line_rows(file_name: str, *lines: str) -> list[dict]:
    return [{"file_name": file_name, "line": line} for line in lines]


def _make_basket_rows() -> list[dict]:
    category_lists = [
        None,
        "",
        ",,",
        'say "a", b ',
        "x|y,back\\slash",
        ",".join(HIGH_CODE_POINT_CHARS),
        "#1,two\nlines",
    ]
    dates = [
        "2024-02-29",
        "2023-02-29",
        "2024-1-5",
        "2024-01-05 25:00:00",
        " 2024-01-05",
        "",
        None,
    ]
    rows = [
        {"category_list": c, "create_date": d}
        for c, d in zip(category_lists, dates, strict=True)
    ]
    return [
        *rows,
        {"user_id": "", "create_date": "2024-03-10 02:30:00"},
        {"user_id": None},
    ]


_CENSUS_LINE = (
    "30, Company, 1, Diploma, 9, Single, Retail, Head, A, F, 0, 0, 40, Veldmark, >50K"
)

# Each added row is a copy of the table's first row with these fields overridden.
_EDGE_CASE_OVERRIDES = {
    "impression_log": [
        {
            "pid": -LARGE_ID,
            "cid": "",
            "ctr_1d": inf,
            "ctr_7d": -inf,
            "imp_1d": nan,
            "discount": -0.0,
        },
        {
            "pid": LARGE_ID,
            "cid": HIGH_CODE_POINT_CHARS[0],
            "ctr_1d": 1.0,
            "ctr_7d": 0.0,
            "label": 0,
            "cnt": -1e6,
        },
        {
            "cid": HIGH_CODE_POINT_CHARS[1],
            "ctr_1d": 0.0,
            "ctr_7d": 0.5,
            "label": 1,
            "catid1": "n/a",
        },
        {
            "label": 7,
            "catid2": None,
            "log_date": None,
            "lst_add": datetime(2024, 3, 10, 2, 30),
        },
        {
            "lst_visit": datetime(2024, 3, 29, 0, 0, 0, 1),
            "lst_add": datetime(2024, 3, 28),
        },
        {"score": nan},
        {"score": nan},
        {"score": None},
    ],
    "impression_lines": _make_line_rows(
        "shard-odd.txt",
        *(
            make_shard_line(pid=pid)
            for pid in ("+5", "-5", " 5", "5.0", "9223372036854775808", "٥")
        ),
        *(
            make_shard_line(cnt=n)
            for n in ("1e999", "1e-999", ".5", "5.", "-1E+3", "1d", "0x1", "NaN", " 1")
        ),
        *(make_shard_line(label=label) for label in ("01", "2", "1 ", "")),
        make_shard_line(log_date=""),
        make_shard_line(log_date="a/b=c" * 80),
        make_shard_line(catid1="21101"),
        make_shard_line() + "|",
        "log_date|pid|short",
        "",
    ),
    "category_codes": [
        {"code": code} for code in ('a"b', "a\\b", "-1", HIGH_CODE_POINT_CHARS[1] * 3)
    ],
    "ratings": [
        *(
            {"user_id": -LARGE_ID, "item_id": i, "epoch_s": 5}
            for i in (LARGE_ID, -7, 777, -7, 3, 4, 5, 6)
        ),
        *(
            {"user_id": LARGE_ID, "item_id": i, "epoch_s": -1, "rating": -2.5}
            for i in (LARGE_ID, -7, 777)
        ),
        *(
            {"user_id": 1, "item_id": 777, "rating": r}
            for r in (nan, inf, None, 0.0, -0.0)
        ),
        {"user_id": 2, "epoch_s": 253_402_300_799},
        {"user_id": 3, "epoch_s": LARGE_ID},
        {"user_id": 4, "epoch_s": 1_710_037_800},
    ],
    "rating_lines": [
        *_make_line_rows(
            "odd.dat",
            "+1::-2::.5e1::-3",
            "1::2::3",
            "1::2::3::",
            "1:: 2::3::4",
            "1::2::1e999::4",
        ),
        *_make_line_rows(
            "odd.base",
            " 5\t5\t0\t1 ",
            "5\t6\t4.\t2",
            "\t5\t6\t4\t2",
            "5\t7\t3",
            "6\t5\t-0\t1",
        ),
        *_make_line_rows("odd.test", "5\t99\t3\t1", "99\t6\t3\t1", "5\t6\t0\t1"),
        *_make_line_rows("odd.txt", "8\t8\t1\t1"),
    ],
    "item_edges": [
        *(
            {"src": -LARGE_ID, "dst": LARGE_ID, "weight": w}
            for w in (nan, inf, -1.0, None, 1e-300, 2.0)
        ),
        {"src": LARGE_ID, "dst": LARGE_ID, "weight": 1.0},
        {"src": 1, "dst": 3, "weight": 0.0},
        {"src": 2, "dst": 4, "weight": 1.0},
    ],
    "item_vectors": [
        *(
            {"item_id": i, "vector": [x] + [1.0] * 63}
            for i, x in enumerate((nan, inf, -inf, None))
        ),
        {"item_id": 4, "vector": [0.0] * 64},
        {"item_id": 5, "vector": []},
        {"item_id": 6, "vector": None},
        *({"item_id": -i} for i in range(1, 10)),
    ],
    "week_baskets": [
        *_make_basket_rows(),
        dict.fromkeys(["user_id", "create_date", "order_week", "category_list"]),
    ],
    "order_baskets": _make_basket_rows(),
    "census_records": [
        {
            "age": -(2**31),
            "capital_gain": 2**31 - 1,
            "capital_loss": -(2**31),
            "race": HIGH_CODE_POINT_CHARS[0],
        },
        {
            "age": 90,
            "race": HIGH_CODE_POINT_CHARS[1],
            "workclass": "\tCompany",
            "income_bracket": "x>50Ky",
        },
        {
            "age": None,
            "education": "",
            "occupation": "  ",
            "is_train": False,
            "income_bracket": None,
        },
        {
            "age": 25,
            "education": "a-b",
            "occupation": "c",
            "native_country": "it's",
            "is_train": False,
        },
        {"age": 65, "education": "a", "occupation": "b-c", "fnlwgt": None},
    ],
    "census_lines": _make_line_rows(
        "odd.test",
        *(
            _CENSUS_LINE.replace("30", age)
            for age in ("+30", "2147483648", "3 0", "30.0", "?", "")
        ),
        "|" + _CENSUS_LINE,
        _CENSUS_LINE + ",",
        "," * 14,
        "   ",
    ),
}


def write_edge_case_tables(folder: Path) -> None:
    """Write every query input table to ``folder``, with its edge-case rows prepended."""
    for name, overrides in _EDGE_CASE_OVERRIDES.items():
        table = pq.read_table(f"{get_data_folder('sf0.001')}/{name}.parquet")
        [base_row] = table.slice(0, 1).to_pylist()
        extra_rows = [
            base_row | {"line_no": LARGE_ID + 3 * i} | override
            for i, override in enumerate(overrides)
        ]
        combined = pa.concat_tables(
            [pa.Table.from_pylist(extra_rows, table.schema), table]
        )
        pq.write_table(combined, folder / f"{name}.parquet")
