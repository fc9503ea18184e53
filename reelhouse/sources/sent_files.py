"""CSV files exactly as their senders wrote them, one file per row: name, charset and bytes.

Senders differ in encoding, byte-order marks, line ends, quoting and column order. Each file is
decoded and read by its own header inside a task; files are independent, so nothing is shuffled.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from reelhouse.layout import RAW_COLUMNS, SOURCE_FILE
from reelhouse.session import ship_with_tasks

#: All fields of a record whose field count differs from its header's; null for every other record.
REJECTED_FIELDS = "fields"
#: Records that leave a task at a time.
BATCH = 5_000


def _records(name: str, text: str, columns: Sequence[str]) -> Iterator[tuple]:
    """The values of `columns`, the file name and, instead of values, all fields of a record that does not fit."""
    csv.field_size_limit(sys.maxsize)
    lines = (r for r in csv.reader(io.StringIO(text, newline=""), skipinitialspace=True) if r)
    header = next(lines, None)
    if header is None:
        return
    if sorted(header) != sorted(columns):
        raise ValueError(f"{name}: columns {header} differ from the expected ones")
    at = [header.index(c) for c in columns]
    for fields in lines:
        if len(fields) == len(header):
            yield (*(fields[i] or None for i in at), name, None)
        else:
            yield (*[None] * len(at), name, fields)


def sent_records(files: DataFrame, columns: Sequence[str] = RAW_COLUMNS) -> DataFrame:
    """Every record of `files` (file_name, charset, content) as text: `columns`, `src_file` and `fields`.

    Empty fields are null, and spaces before an unquoted field are dropped; all other text stays as
    sent. A record with more or fewer fields than its header comes whole in `fields`. A null
    charset is read as UTF-8; a null or empty file has no records. Other columns than the expected
    ones, or bytes that the charset does not allow, are an error.
    """
    columns = list(columns)
    kinds = [pa.string()] * (len(columns) + 1) + [pa.list_(pa.string())]
    names = [*columns, SOURCE_FILE, REJECTED_FIELDS]

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for name, charset, content in zip(*batch.columns):
                text = (content.as_py() or b"").decode(charset.as_py() or "utf-8").removeprefix("﻿")
                for record in _records(name.as_py(), text, columns):
                    rows.append(record)
                    if len(rows) == BATCH:
                        yield table(rows)
                        rows = []
            yield table(rows)

    schema = ", ".join(f"{c} string" for c in names[:-1]) + f", {REJECTED_FIELDS} array<string>"
    return files.select("file_name", "charset", "content").mapInArrow(parse, schema)


ship_with_tasks(__name__)
