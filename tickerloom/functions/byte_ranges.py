"""Executor-side helpers for reading lines by byte range and tracking CSV quote state.

In UTF-8 and CP949, line feeds, commas and quotes never occur inside a multibyte character,
so these helpers work before a file's encoding has been detected.
"""

import re
from codecs import BOM_UTF8
from collections.abc import Iterator, Sequence

import pyarrow as pa

from tickerloom.functions.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

SCAN_DDL = (
    "path string, start bigint, length bigint, is_blank boolean, opens boolean, stays boolean,"
    " next_record bigint, valid_in array<string>"
)
_SCAN_TYPE = pa.struct(
    {
        "length": pa.int64(),
        **dict.fromkeys(("is_blank", "opens", "stays"), pa.bool_()),
        "next_record": pa.int64(),
        "valid_in": pa.list_(pa.string()),
    }
)
_TO_CLOSING_QUOTE = rb'(?:[^"]++|"")*+"'
# A quote opens a quoted field only at the start of the field; elsewhere (5" disk) it is literal.
_BALANCED_QUOTES = re.compile(rb'(?:[^"]++|(?<=[^,\n])"|"%s)*+' % _TO_CLOSING_QUOTE)
_REST_OF_RECORD = re.compile(
    rb'%s(?:[^"\n]++|(?<!,)"|"%s)*+\n' % ((_TO_CLOSING_QUOTE,) * 2)
)
_BLANK_LINES = re.compile(rb"(?:[ \t]*+\r?\n)*+")


def read_lines_in_range(file: pa.NativeFile, start: int, stop: int) -> bytes:
    """Read the complete lines that begin in the byte range ``[start, stop)``."""
    start = _find_line_start(file, start)
    stop = _find_line_start(file, stop)
    return file.read_at(stop - start, start)


def _find_line_start(file: pa.NativeFile, offset: int) -> int:
    """Return the first line start at or after ``offset``, or the file size if there is none."""
    while 0 < offset < file.size():
        chunk = file.read_at(4096, offset - 1)
        if b"\n" in chunk:
            return offset + chunk.index(b"\n")
        offset += len(chunk)
    return min(offset, file.size())


def cut_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Explode each file's ``ranges`` into one row per range, with its lines as ``content``."""
    for batch in batches:
        contents = [
            read_lines_in_range(
                pa.BufferReader(content.as_buffer()),
                byte_range["start"],
                byte_range["stop"],
            )
            for content, ranges in zip(batch["content"], batch["ranges"].to_pylist())
            for byte_range in ranges
        ]
        exploded = pa.RecordBatch.from_struct_array(batch["ranges"].flatten())
        yield exploded.append_column("content", pa.array(contents, pa.binary()))


def scan_quotes(
    batches: Iterator[pa.RecordBatch], encodings: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Summarize each range's line-aligned ``content`` as a row with the ``SCAN_DDL`` schema.

    A task cannot know whether its range starts inside a quoted field, so it reports both cases.
    ``opens`` is true if the range ends inside quotes when it starts outside them. If it starts
    inside, ``stays`` is true if it also ends inside, and ``next_record`` is the offset of the
    first record that starts in the range.
    """
    for batch in batches:
        ranges = zip(batch["content"], batch["start"].to_pylist())
        scans = pa.array(
            [
                _scan_range(content.as_py(), start, encodings)
                for content, start in ranges
            ],
            _SCAN_TYPE,
        )
        yield pa.record_batch(
            [batch["path"], batch["start"], *scans.flatten()],
            ["path", "start", *_SCAN_TYPE.names],
        )


def _scan_range(content: bytes, start: int, encodings: Sequence[str]) -> tuple:
    text = content if start else content.removeprefix(BOM_UTF8)
    record_tail = _REST_OF_RECORD.match(text)
    return (
        len(content),
        bool(_BLANK_LINES.fullmatch(text)),
        not _BALANCED_QUOTES.fullmatch(text),
        not (
            record_tail
            and _BALANCED_QUOTES.fullmatch(text, record_tail.end())
            or _record_ends_at_eof(text)
        ),
        record_tail and record_tail.end(),
        [encoding for encoding in encodings if _is_decodable(content, encoding)],
    )


def _record_ends_at_eof(text: bytes) -> bool:
    """Return whether a record from an earlier range ends at EOF without a trailing newline."""
    return not text.endswith(b"\n") and bool(_REST_OF_RECORD.fullmatch(text + b"\n"))


def _is_decodable(content: bytes, encoding: str) -> bool:
    try:
        content.decode(encoding)
    except UnicodeDecodeError:
        return False
    return True
