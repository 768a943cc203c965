"""Test that split reads match whole-file reads, using synthetic, deliberately corrupt files."""

import random

import pytest
from pyspark.sql import functions as F

from tests import brute_force, odd_archive
from tests.odd_archive import FOLDERS, INGESTED_AT, NINE_AM
from tests.support import (
    assert_rows_equal,
    collect_rows,
    get_shuffled_columns,
    table,
    write_tree,
)
from tickerloom.functions import csv_bytes
from tickerloom.plans import archive
from tickerloom.plans.inputs import SPLIT_BYTES, Tables
from tickerloom.sinks import landing
from tickerloom.sources import news_archive, news_pieces, price_exports
from tickerloom.sources.pieces import InTableFiles, compute_record_ranges
from tickerloom.sources.price_exports import ExportPriceSource
from tickerloom.sources.trees import FileTree


@pytest.fixture
def folder_map(spark):
    return table(spark, "folder_map", FOLDERS)


def held(spark, files):
    return InTableFiles(
        table(
            spark,
            "news_files",
            [(path, NINE_AM, content) for path, content in files.items()],
        )
    )


def read_in_splits(spark, origin, root, files, piece_bytes):
    if origin == "tree":
        write_tree(root, files)
        return news_archive.read_archive_files(spark, root, piece_bytes=piece_bytes)
    reader = held(spark, files)
    return news_pieces.read_files(reader, reader.listing(), piece_bytes)


def count_nonempty_partitions(df):
    return df.select(F.spark_partition_id()).distinct().count()


def make_random_files(seed, n_files):
    """Generate files with random quotes, newlines and BOMs in UTF-8, CP949 or unsupported UTF-16."""
    rng = random.Random(seed)
    fragments = [
        *'""",\n\n\n\r a똠',
        '"\n"',
        ',"x\n',
        '""',
        "\r\n",
        "\n2024-01-05\n",
        "\n﻿",
    ]
    headers = ["", "﻿", "\n \r\n", '﻿"day\n",title,,,,\n', "day,title,c,d,e\n"]
    texts = [
        rng.choice(headers) + "".join(rng.choices(fragments, k=rng.randint(0, 40)))
        for _ in range(n_files)
    ]
    encodings = ["utf-8", "utf-8", "utf-8", "cp949", "cp949", "utf-16"]
    return {
        f"data/acme/{index}.csv": text.encode(rng.choice(encodings), "ignore")
        for index, text in enumerate(texts)
    }


@pytest.mark.parametrize("piece_bytes", [1, 7, 30])
def test_ranges_align_with_record_boundaries(spark, piece_bytes):
    files = {
        path: content
        for path, content in make_random_files(piece_bytes, 400).items()
        if b"\0" not in content
    }
    reader = held(spark, files)
    parsed_splits = {path: [] for path in files}
    ranges_df = compute_record_ranges(reader, reader.listing(), piece_bytes)
    for path, start, stop, is_first, _, ends_in_quotes in sorted(
        collect_rows(ranges_df)
    ):
        assert is_first == (not parsed_splits[path])
        encoding = csv_bytes._split(files[path])[0] or "latin-1"
        parsed_splits[path].append(
            csv_bytes._parse_byte_range(files[path][start:stop], encoding, start)
        )
        if stop == len(files[path]):
            expected = csv_bytes._parse_byte_range(files[path], encoding, 0)
            assert (
                ends_in_quotes in (None, expected is None)
                and None not in parsed_splits[path][:-1]
            )
            assert expected == (
                None
                if parsed_splits[path][-1] is None
                else sum(parsed_splits[path], [])
            )
    assert all(parsed_splits.values()) and sum(
        map(len, parsed_splits.values())
    ) > 1.3 * len(files)


@pytest.mark.parametrize("origin, piece_bytes", [("tree", 5), ("table", 12)])
def test_split_reads_match_whole_file_reads_on_random_files(
    spark, folder_map, tmp_path, origin, piece_bytes
):
    files = make_random_files(origin, 600) | odd_archive.FILES
    splits_df = read_in_splits(spark, origin, tmp_path, files, piece_bytes)
    expected_df = news_archive.parse_archive(
        held(spark, files).table, folder_map, INGESTED_AT
    )
    assert_rows_equal(
        news_archive.parse_archive(splits_df, folder_map, INGESTED_AT), expected_df
    )
    assert expected_df.select("status").distinct().count() == 4
    audits = [
        news_archive.audit_folders(df, folder_map)
        for df in (splits_df, held(spark, files).table)
    ]
    assert_rows_equal(*audits)


def test_properties_detected_in_late_splits_apply_to_whole_file(
    spark, folder_map, tmp_path
):
    # These bytes are valid in both UTF-8 and CP949, but decode to different text.
    ambiguous_csv = "title,day\n".encode() + "é,soon\n".encode() * 50
    dated_row = b"t,2024-01-05\n"
    files = {
        "data/acme/korean.csv": ambiguous_csv + "똠,x\n".encode("cp949"),
        "data/acme/mixed.csv": ambiguous_csv
        + "똠,x\n".encode("cp949")
        + dated_row * 9
        + "가,x\n".encode(),
        "data/acme/half.csv": ambiguous_csv + dated_row * 50,
        "data/acme/most.csv": ambiguous_csv + dated_row * 51,
        "data/acme/dated header.csv": b"title,2024-01-05\n"
        + b"t,soon\n" * 20
        + dated_row * 20,
        "data/acme/wide.csv": ambiguous_csv + b"1,2,3\n",
        "data/acme/open.csv": ambiguous_csv + b'1,"2\n' + dated_row * 50,
        "data/acme/late header.csv": b" \r\n" * 99
        + "　\n".encode() * 99
        + ambiguous_csv,
        "data/acme/blank.csv": b" \r\n" * 99,
    }
    splits_df = read_in_splits(spark, "tree", tmp_path / "root", files, 64)
    output = landing.write_news(
        news_archive.parse_archive(splits_df, folder_map, INGESTED_AT), tmp_path / "out"
    )
    expected_articles = brute_force.parse_archive_articles(
        files.items(), dict(FOLDERS), INGESTED_AT
    )
    assert_rows_equal(output.articles, expected_articles)
    reasons = {
        "mixed": "undecodable",
        "wide": "malformed",
        "open": "malformed",
        "blank": "empty",
    }
    expected_rejects = [
        (f"data/acme/{name}.csv", "000100", reason) for name, reason in reasons.items()
    ]
    assert_rows_equal(output.rejects, expected_rejects)
    assert_rows_equal(output.paths, zip(files))


def test_large_cp949_file_is_decoded_in_parallel(spark, folder_map, tmp_path):
    body = '"똠방각하 ""수주"",\r\n\r\n2024/1/9,둘째 줄"'
    lines = [f"2024/1/{n % 31 + 1},제목 {n},{body}\r\n" for n in range(30_000)]
    files = {"data/acme/all.csv": f"날짜,제목,본문\r\n{''.join(lines)}".encode("cp949")}
    splits_df = read_in_splits(spark, "tree", tmp_path, files, 50_000)
    articles_df = news_archive.articles(
        news_archive.parse_archive(splits_df, folder_map)
    )
    assert_rows_equal(
        articles_df,
        brute_force.parse_archive_articles(files.items(), dict(FOLDERS), INGESTED_AT),
    )
    assert count_nonempty_partitions(articles_df) >= min(
        4, spark.sparkContext.defaultParallelism
    )
    assert splits_df.agg(F.max(F.octet_length("content"))).first()[0] < 50_100
    assert get_shuffled_columns(articles_df) & {
        "path",
        "content",
        "records",
        "cells",
        "body",
    } == {"path"}


@pytest.mark.parametrize("origin", ["table", "tree", "export"])
def test_price_export_is_split_when_all_boundaries_fall_inside_quotes(
    spark, tmp_path, origin
):
    note = "2024-01-09,x,not a bar,1,1,1,1,1\n" * 20
    lines = [f'2024-01-02,"{note}""",{n}" disk,1,2,1,2,{n}\n' for n in range(2_000)]
    text = "date,note,ticker,open,high,low,close,volume\n" + "".join(lines)
    write_tree(tmp_path, {"big/prices.csv": text.encode()})
    if origin == "table":
        files_df = table(spark, "price_files", [("big/prices.csv", text)])
        bars_df = price_exports.load_from_table(files_df, piece_bytes=20_000).bars
    elif origin == "tree":
        bars_df = price_exports.load_from_directory(
            spark, tmp_path, piece_bytes=20_000
        ).bars
    else:
        bars_df = ExportPriceSource(tmp_path / "big", piece_bytes=20_000).read(spark)
    assert_rows_equal(
        bars_df.select("ticker", "volume"), [(f'{n}" disk', n) for n in range(2_000)]
    )
    assert count_nonempty_partitions(bars_df) >= min(
        4, spark.sparkContext.defaultParallelism
    )


def test_record_spanning_many_splits_stays_in_one_range(spark, tmp_path):
    write_tree(
        tmp_path,
        {"a.csv": b'a,b\n1,"' + b"x\n" * 100 + b'"\n2,' + b"y" * 100 + b"\n3,z"},
    )
    tree = FileTree(spark, tmp_path)
    ranges_df = compute_record_ranges(tree, tree.entries(""), 10).select(
        "start", "stop"
    )
    assert_rows_equal(ranges_df, [(0, 209), (209, 312), (312, 315)])


def test_split_reads_match_whole_file_reads_on_sample_archive(spark, data_dir):
    assert (
        Tables(spark, data_dir)["news_files"]
        .filter(f"length(content) > {SPLIT_BYTES}")
        .count()
    )
    expected_df = archive.load_news_corpus(spark, data_dir)
    assert_rows_equal(archive.load_news_in_pieces(spark, data_dir), expected_df)
    for job in (archive.decode_news_files, archive.detect_news_layout):
        assert_rows_equal(job(spark, data_dir, piece_bytes=300), job(spark, data_dir))
