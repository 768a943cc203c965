"""Tests for news archive ingestion. All input files are synthetic."""

import csv
import io
from collections import Counter
from datetime import date, datetime

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import brute_force
from tests.odd_archive import (
    EXPECTED_ARTICLES,
    FILES,
    FOLDERS,
    INGESTED_AT,
    NINE_AM,
    EXPECTED_REJECTS,
)
from tests.support import (
    assert_rows_equal,
    get_executed_plan,
    collect_rows,
    table,
    write_tree,
)
from tickerloom.functions import csv_bytes, csv_text
from tickerloom.functions.times import parse_timestamp
from tickerloom.plans import archive
from tickerloom.plans.inputs import Tables
from tickerloom.sinks import landing
from tickerloom.sources import news_archive
from tickerloom.workspace import create_local_df


def make_files_table(spark, files):
    return table(
        spark,
        "news_files",
        [(path, NINE_AM, content) for path, content in files.items()],
    )


@pytest.fixture
def folder_map(spark):
    return table(spark, "folder_map", FOLDERS)


@pytest.mark.parametrize("origin", ["table", "tree"])
def test_mixed_archive_splits_into_articles_and_rejects(
    spark, folder_map, tmp_path, origin
):
    root = tmp_path / "뉴스 [2024]"
    write_tree(root, FILES)
    files_df = (
        make_files_table(spark, FILES)
        if origin == "table"
        else news_archive.read_archive_files(spark, root)
    )
    result = landing.write_news(
        news_archive.parse_archive(files_df, folder_map, INGESTED_AT), tmp_path / "out"
    )
    assert_rows_equal(result.articles, EXPECTED_ARTICLES)
    assert_rows_equal(result.rejects, EXPECTED_REJECTS)


@pytest.mark.parametrize("folder", ["other", "data"])
def test_missing_or_empty_archive_returns_empty_table(
    spark, folder_map, tmp_path, folder
):
    (tmp_path / folder).mkdir()
    parsed_df = news_archive.parse_archive(
        news_archive.read_archive_files(spark, tmp_path), folder_map
    )
    result = landing.write_news(parsed_df, tmp_path / "out")
    assert result.articles.columns == news_archive.ARTICLE_COLUMNS
    assert result.articles.isEmpty() and result.rejects.isEmpty()


def test_reads_only_mapped_folders_without_embedding_paths_in_plan(
    spark, folder_map, tmp_path
):
    write_tree(tmp_path, FILES)
    files_df = news_archive.read_archive_files(spark, tmp_path, folder_map)
    folders = {path.split("/")[1] for path, *_ in collect_rows(files_df)}
    assert folders == {"acme", "가나 [old] 100%+", "_quiet"}
    assert (
        "LocalTableScan" not in get_executed_plan(files_df)
        and not files_df.inputFiles()
    )


def test_fallback_time_formats_are_optional_and_tried_in_order(spark, folder_map):
    expected = {
        "2024-01-05 09:30": datetime(2024, 1, 5, 9, 30),
        # This time does not exist in the session time zone (DST gap).
        "2024.03.10 02:30": datetime(2024, 3, 10, 2, 30),
        "2024-01-05T14:30:07.250": datetime(2024, 1, 5, 14, 30, 7, 250_000),
        "01/05/2024": datetime(2024, 1, 5),
        "13/05/2024": datetime(2024, 5, 13),
        **dict.fromkeys(
            ["2024.02.30 14:30", "2024.01.05 09:30 ", "0000.01.05 09:30", ""]
        ),
    }
    formats = [
        "yyyy.MM.dd HH:mm",
        "yyyy-MM-dd'T'HH:mm:ss.SSS",
        "MM/dd/yyyy",
        "dd/MM/yyyy",
    ]
    text = "date_time,ticker,title\n" + "".join(
        f"{time_text},1,{time_text}\n" for time_text in expected
    )
    files_df = make_files_table(spark, {"data/acme/a.csv": text.encode()})
    parsed_df = news_archive.parse_archive(files_df, folder_map, time_formats=formats)
    assert_rows_equal(parsed_df.select("title", "date_time"), expected.items())
    assert (
        news_archive.articles(news_archive.parse_archive(files_df, folder_map)).count()
        == 1
    )
    report_df = news_archive.try_time_formats(
        create_local_df(spark, zip(expected), "time_text string"), formats
    )
    statuses = ["default", *["recovered"] * 4, *["dropped"] * 4]
    assert_rows_equal(report_df, zip(expected, expected.values(), statuses))


def test_files_without_timestamps_default_to_current_date(spark, folder_map):
    files_df = make_files_table(spark, {"data/acme/a.csv": b"a,b\n1,2"})
    ((timestamp,),) = collect_rows(
        news_archive.parse_archive(files_df, folder_map).select("date_time")
    )
    assert abs((timestamp.date() - date.today()).days) <= 1 and timestamp.hour == 0


def test_large_fields_and_wide_rows_are_not_truncated(spark, folder_map):
    body = 'x""y,\n' * 200_000
    files = {
        "data/acme/big.csv": f'a,b\nt,"{body}"\n'.encode(),
        "data/acme/broad.csv": ("a," * 20_000 + "\n" + '"v",' * 20_000).encode(),
    }
    parsed_df = news_archive.parse_archive(make_files_table(spark, files), folder_map)
    assert_rows_equal(parsed_df.select("body"), [(body.replace('""', '"'),), ("v",)])


def test_audit_reports_counts_per_folder(spark, folder_map):
    expected = [
        ("acme", "000100", 12, 5, 11, 9),
        ("가나 [old] 100%+", "000200", 1, 0, 1, 1),
        ("muted", None, 1, 0, 0, 0),
        ("stray", None, 1, 0, 0, 0),
        ("idle", "000300", 0, 0, 0, 0),
        ("_quiet", "000400", 2, 0, 3, 3),
    ]
    assert_rows_equal(
        news_archive.audit_folders(make_files_table(spark, FILES), folder_map), expected
    )


def test_parse_timestamp_formats(spark):
    valid_cases = {
        "2024/1/5": datetime(2024, 1, 5),
        "2024-01-05T09:30:15": datetime(2024, 1, 5, 9, 30, 15),
        "2024-3-10 2:30": datetime(2024, 3, 10, 2, 30),
    }
    invalid_cases = [
        "",
        "2024",
        "20240105",
        " 2024-01-05",
        "2024-01-05\n",
        "2024-13-01",
        "0000-01-01",
    ]
    invalid_cases += [
        "2024-01-05 24:00",
        "2024-01-05 09:30:60",
        "2024-01-05 09",
        "2024-01-05T09:30:00Z",
    ]
    input_df = create_local_df(
        spark, [(text,) for text in (*valid_cases, *invalid_cases)], "text string"
    )
    parsed_df = input_df.select("text", parse_timestamp(F.col("text")))
    assert dict(collect_rows(parsed_df)) == {
        **valid_cases,
        **dict.fromkeys(invalid_cases),
    }


def parse_csv_texts(spark, texts):
    """Return the records of each CSV string, asserting that the text and byte parsers agree."""
    files_df = create_local_df(spark, enumerate(texts), "number int, text string")
    records_col = F.transform(csv_text.records(F.col("text")), csv_text.cells)
    text_records = [
        rows for _, rows in sorted(collect_rows(files_df.select("number", records_col)))
    ]
    input_batch = pa.record_batch(
        {"content": [f"a,b,c,d\n{text}".encode() for text in texts]}
    )
    (parsed_batch,) = csv_bytes.split_files([input_batch])
    assert parsed_batch["records"].to_pylist() == text_records
    return text_records


def test_stray_quotes_and_carriage_returns_are_parsed_as_literals(spark):
    assert parse_csv_texts(spark, ['5" disk,"a"b\nx\ry,z']) == [
        [['5" disk', "ab"], ["x\ry", "z"]]
    ]


_CELL = st.text('a가,"\n\r \\$', max_size=5)
_RECORDS = st.lists(st.lists(_CELL, min_size=2, max_size=4), max_size=4)


@settings(max_examples=25, deadline=None, database=None)
@given(files=st.lists(_RECORDS, min_size=10, max_size=20), quote_all=st.booleans())
def test_csv_writer_output_round_trips(spark, files, quote_all):
    texts = []
    for records in files:
        buffer = io.StringIO()
        quoting = csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL
        csv.writer(buffer, quoting=quoting).writerows(records)
        texts.append(buffer.getvalue())
    assert parse_csv_texts(spark, texts) == files


def test_archive_parsing_does_not_shuffle_content(spark, data_dir):
    tables = Tables(spark, data_dir)
    files_df = spark.read.parquet(tables.path("news_files"))
    plan = get_executed_plan(
        news_archive.articles(
            news_archive.parse_archive(files_df, tables["folder_map"])
        )
    )
    assert "Exchange hashpartitioning" not in plan and "BatchEvalPython" not in plan


@pytest.fixture(scope="module")
def stored(spark, any_dir):
    tables = Tables(spark, any_dir)
    return collect_rows(tables["news_files"]), dict(collect_rows(tables["folder_map"]))


@pytest.fixture(scope="module")
def articles(stored):
    return list(brute_force.parse_archive_articles(*stored, INGESTED_AT))


def test_decoding_and_layout_detection_match_brute_force(spark, any_dir, stored):
    expected_decoded, expected_layouts = [], []
    for path, _, ticker, content in brute_force.get_mapped_files(*stored):
        encoding, status, header, records = brute_force.decode_file(content)
        expected_decoded.append(
            (path, ticker, encoding, status, header, header and len(records))
        )
        if status == "ok":
            expected_layouts.append((path, *brute_force.infer_layout(header, records)))
    assert_rows_equal(archive.decode_news_files(spark, any_dir), expected_decoded)
    assert_rows_equal(archive.detect_news_layout(spark, any_dir), expected_layouts)


def test_articles_are_sorted_by_timestamp(spark, any_dir, articles):
    loaded_rows = collect_rows(archive.load_news_corpus(spark, any_dir))
    assert sorted(loaded_rows) == sorted(articles)
    assert [row[2] for row in loaded_rows] == sorted(row[2] for row in articles)


def test_articles_read_from_directory_match_brute_force(
    spark, stored, articles, tmp_path
):
    write_tree(tmp_path, {path: content for path, _, content in stored[0]})
    folder_map = table(spark, "folder_map", stored[1].items())
    files_df = news_archive.read_archive_files(spark, tmp_path)
    loaded_df = news_archive.articles(
        news_archive.parse_archive(files_df, folder_map, INGESTED_AT)
    )
    assert_rows_equal(loaded_df, articles)


def test_audit_article_counts_match_brute_force(spark, any_dir, articles):
    audit_df = archive.news_ingest_audit(spark, any_dir).filter("n_articles > 0")
    counts_by_folder = Counter(path.split("/")[1] for path, *_ in articles)
    assert_rows_equal(audit_df.select("folder", "n_articles"), counts_by_folder.items())


def test_panel_matches_brute_force(spark, any_dir, articles):
    tables = Tables(spark, any_dir)
    daily_features = brute_force.compute_daily_features(
        [a[2:] for a in articles], collect_rows(tables["lexicon"])
    )
    expected = [
        (*bar, *daily_features.get(bar[:2], [0] * 7)) for bar in _distinct_bars(tables)
    ]
    assert_rows_equal(archive.build_panel(spark, any_dir), expected)


def test_combined_features_match_brute_force(spark, any_dir, articles):
    tables = Tables(spark, any_dir)
    lexicon = collect_rows(tables["lexicon"])
    archived = [a[2:] for a in articles]
    crawled = [row[1:5] for row in collect_rows(tables["news_articles"])]
    archive_features = brute_force.compute_daily_features(archived, lexicon)
    expected = [
        (*key, *values, archive_features.get(key, [0])[0])
        for key, values in brute_force.compute_daily_features(
            archived + crawled, lexicon
        ).items()
    ]
    assert_rows_equal(archive.combined_news_features(spark, any_dir), expected)


def _distinct_bars(tables):
    return {
        (code, trade_date, *values)
        for trade_date, code, *values in collect_rows(tables["ohlcv_daily"])
    }
