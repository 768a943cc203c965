"""A small synthetic news archive with some deliberately corrupt files, and its expected output."""

from datetime import datetime

INGESTED_AT = datetime(2024, 9, 30)
NINE_AM = datetime(2024, 1, 5, 9)
FOLDERS = [
    ("acme", "000100"),
    ("가나 [old] 100%+", "000200"),
    ("muted", None),
    ("idle", "000300"),
]
FOLDERS += [("_quiet", "000400")]
CANONICAL_CSV = (
    " date_time , ticker,title ,body\r\n"
    '2024-01-05 09:30:00,007,"a, ""b""","two\r\nlines"\r\n'
    "\r\n"
    "2024-02-30 09:30:00,007,impossible,x\r\n"
    "2024/1/5,,short\r\n"
)
FILES = {
    "data/acme/canonical.csv": CANONICAL_CSV.encode("utf-8-sig"),
    "data/acme/deep/er/nobody.csv": b"date_time,ticker,title\n2024-01-05T9:05,1,t",
    "data/가나 [old] 100%+/korean.csv": "날짜,제목,본문\n2024/1/5,똠방,각하\n".encode(
        "cp949"
    ),
    "data/acme/zeros.csv": b"0,0,day\nt,b,2024-01-05\nu,c,2024-1-5\nv,d,2024-01-05 17:00\n",
    "data/acme/half.csv": b"title,day\nt,2024-01-05\nu,soon\n",
    "data/acme/score.csv": b"score,date\n0.50,2024-01-05\n",
    "data/acme/memo.csv": b"memo\nalone\n",
    "data/acme/header.csv": b"a,b\n",
    "data/acme/blank.csv": b"\xef\xbb\xbf\n \r\n",
    "data/acme/void.csv": b"",
    "data/acme/wide.csv": "a,b\n1,2\n".encode("utf-16"),
    "data/acme/open.csv": b'a,b\n1,"2""\n3,4\n',
    "data/acme/long.csv": b"a,b\n1,2\n1,2,\n",
    "data/_quiet/_a.csv": b"a,b\n1,2\n",
    "data/_quiet/.old/_2023/.b.csv": b'a,b\n" "\n \n3,4\n',
    "data/acme/upper.CSV": b"a,b\n1,2\n",
    "data/muted/skipped.csv": b"a,b\n1,2\n",
    "data/stray/skipped.csv": b"a,b\n1,2\n",
    "data/loose.csv": b"a,b\n1,2\n",
    "old/data/acme/elsewhere.csv": b"a,b\n1,2\n",
}
EXPECTED_ARTICLES = [
    (
        "data/acme/canonical.csv",
        1,
        datetime(2024, 1, 5, 9, 30),
        "007",
        'a, "b"',
        "two\r\nlines",
    ),
    ("data/acme/canonical.csv", 3, datetime(2024, 1, 5), "000100", "short", ""),
    ("data/acme/deep/er/nobody.csv", 1, datetime(2024, 1, 5, 9, 5), "1", "t", ""),
    ("data/가나 [old] 100%+/korean.csv", 1, NINE_AM, "000200", "똠방", "각하"),
    ("data/acme/zeros.csv", 1, NINE_AM, "000100", "t", "b"),
    ("data/acme/zeros.csv", 2, NINE_AM, "000100", "u", "c"),
    ("data/acme/zeros.csv", 3, NINE_AM, "000100", "v", "d"),
    ("data/acme/half.csv", 1, INGESTED_AT, "000100", "t", "2024-01-05"),
    ("data/acme/half.csv", 2, INGESTED_AT, "000100", "u", "soon"),
    ("data/acme/score.csv", 1, NINE_AM, "000100", "Daily score", "0.50"),
    ("data/_quiet/_a.csv", 1, INGESTED_AT, "000400", "1", "2"),
    ("data/_quiet/.old/_2023/.b.csv", 1, INGESTED_AT, "000400", " ", ""),
    ("data/_quiet/.old/_2023/.b.csv", 2, INGESTED_AT, "000400", "3", "4"),
]
EXPECTED_REJECTS = [
    ("data/acme/blank.csv", "000100", "empty"),
    ("data/acme/void.csv", "000100", "empty"),
    ("data/acme/wide.csv", "000100", "undecodable"),
    ("data/acme/open.csv", "000100", "malformed"),
    ("data/acme/long.csv", "000100", "malformed"),
]
