"""Executor-side decoding and parsing of news CSV files.

Spark's ``decode`` does not support CP949 (Korean), so the bytes must be decoded in Python.
Parsing them there too takes well under half the time of parsing the decoded text in Spark.
"""

import csv
import io
import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickerloom.functions.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Encodings are tried in this order. CP949 is a superset of EUC-KR.
ENCODINGS = ("utf-8", "cp949")
SPLIT_DDL = (
    "encoding string, status string, header array<string>, records array<array<string>>"
)

_MAX_CHUNK_BYTES = 4 << 20
_RECORD_TYPE = pa.list_(pa.string())
_BARE_CR = re.compile(r"\r(?!\n)")
# The csv module treats a bare carriage return as a record terminator, so replace it during
# parsing with a surrogate, which cannot occur in decoded text.
_CR_PLACEHOLDER = "\ud800"


def split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse the ``content`` column and replace it with the ``SPLIT_DDL`` columns.

    A row with a ``piece`` is a file split whose encoding, status and header are already known.
    """
    column_types = {
        "encoding": pa.string(),
        "status": pa.string(),
        "header": _RECORD_TYPE,
    }
    column_types["records"] = pa.list_(_RECORD_TYPE)
    for batch in _chunk_batches(batches):
        splits = (
            batch["piece"].to_pylist()
            if "piece" in batch.column_names
            else repeat(None)
        )
        results = [
            _parse_split(content, split) if split else _split(content or b"")
            for content, split in zip(batch["content"].to_pylist(), splits)
        ]
        batch = batch.drop_columns("content")
        for i, (name, data_type) in enumerate(column_types.items()):
            batch = batch.append_column(
                name, pa.array([result[i] for result in results], data_type)
            )
        yield batch


def split_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace record-aligned ``content`` with ``rows`` parsed using ``encoding`` and ``start``."""
    for batch in _chunk_batches(batches):
        ranges = batch.select(["content", "encoding", "start"]).to_pylist()
        rows = pa.array(
            [_parse_byte_range(**byte_range) for byte_range in ranges],
            pa.list_(_RECORD_TYPE),
        )
        yield batch.drop_columns("content").append_column("rows", rows)


def _chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slice each batch where cumulative content size reaches a multiple of ``_MAX_CHUNK_BYTES``."""
    for batch in filter(len, batches):
        end_offsets = (
            pc.binary_length(batch["content"]).fill_null(0).to_numpy().cumsum()
        )
        _, start_indices, counts = np.unique(
            end_offsets // _MAX_CHUNK_BYTES, return_index=True, return_counts=True
        )
        yield from map(batch.slice, start_indices, counts)


def _parse_split(content: bytes, split: dict) -> tuple:
    if split["status"] != "ok":
        return split["encoding"], split["status"], None, None
    records = _parse_byte_range(content, split["encoding"], split["start"])[
        split["holds_header"] :
    ]
    return split["encoding"], "ok", [name.strip() for name in split["header"]], records


def _parse_byte_range(
    content: bytes, encoding: str | None, start: int
) -> list[list[str]] | None:
    text = content.decode(encoding) if content else ""
    return _parse_records(text if start else text.removeprefix("\N{BYTE ORDER MARK}"))


def _split(content: bytes) -> tuple:
    for encoding in ENCODINGS:
        try:
            rows = _parse_byte_range(content, encoding, start=0)
        except UnicodeDecodeError:
            continue
        if rows == []:
            return encoding, "empty", None, None
        if rows is None or max(map(len, rows)) > len(rows[0]):
            return encoding, "malformed", None, None
        return encoding, "ok", [name.strip() for name in rows[0]], rows[1:]
    return None, "undecodable", None, None


def _parse_records(text: str) -> list[list[str]] | None:
    """Return the non-blank CSV records, or None if a quoted field is unterminated."""
    text, n_bare_crs = _BARE_CR.subn(_CR_PLACEHOLDER, text)
    lines = [*io.StringIO(text, newline=""), "\n"]
    csv.field_size_limit(2**31 - 1)
    reader = csv.reader(lines)
    # The blank sentinel line parses as an empty record unless an unterminated quote consumes it.
    *records, (sentinel, _) = [(row, reader.line_num) for row in reader]
    if sentinel:
        return None
    # Detect blank lines in the raw text, so that a quoted space still counts as a record.
    rows = [
        row for row, last_line_num in records if not lines[last_line_num - 1].isspace()
    ]
    return (
        [[cell.replace(_CR_PLACEHOLDER, "\r") for cell in row] for row in rows]
        if n_bare_crs
        else rows
    )
