"""Test that incremental syncs match a full load, even after interruption. Files are synthetic."""

import os
from datetime import UTC, datetime
from pathlib import Path

import pytest

from tests import brute_force, odd_archive
from tests.odd_archive import FOLDERS, INGESTED_AT
from tests.support import assert_rows_equal, collect_rows, setting, table, write_tree
from tickerloom import cli
from tickerloom.operators.sentiment import Lexicon
from tickerloom.sinks.archive_mirror import ArchiveMirror
from tickerloom.sinks.keyed_table import KeyedTable

LEXICON = [(1, "positive", "up", 1.0), (2, "negative", "down", -0.5)]
MAY, JUNE, JULY = (datetime(2024, month, 2, 8) for month in (5, 6, 7))


def make_news_csv(*days_and_titles):
    lines = [
        f"2024-03-{day_of_month:02d},{title}\n"
        for day_of_month, title in days_and_titles
    ]
    return f"day,title\n{''.join(lines)}".encode()


INITIAL_FILES = {
    **{path: (MAY, content) for path, content in odd_archive.FILES.items()},
    "data/acme/stays.csv": (MAY, make_news_csv((1, "up"), (2, "up"))),
    "data/acme/goes.csv": (JUNE, make_news_csv((2, "down"), (3, "down"))),
    "data/acme/changes.csv": (JUNE, make_news_csv((4, "up"), (5, "up"), (6, "up"))),
    "data/idle/breaks.csv": (JUNE, make_news_csv((7, "up"))),
    "data/idle/same day.csv": (JUNE, make_news_csv((3, "up"))),
}
UPDATED_FILES = {
    **{
        path: file
        for path, file in INITIAL_FILES.items()
        if "goes" not in path and "void" not in path
    },
    "data/acme/changes.csv": (JULY, make_news_csv((4, "up"), (5, "down"), (8, "up"))),
    "data/idle/breaks.csv": (JULY, make_news_csv((7, '"up'))),
    "data/acme/open.csv": (JULY, make_news_csv((9, "mended"))),
    "data/acme/late copy.csv": (
        datetime(2020, 1, 1),
        INITIAL_FILES["data/acme/changes.csv"][1][:24],
    ),
}


def make_files_table(spark, snapshot):
    return table(
        spark, "news_files", [(path, *file) for path, file in snapshot.items()]
    )


def write_files_tree(root, snapshot):
    write_tree(root, {path: content for path, (_, content) in snapshot.items()})
    for path, (modified_at, _) in snapshot.items():
        os.utime(root / path, (modified_at.replace(tzinfo=UTC).timestamp(),) * 2)
    return root


def loaded(snapshot, folders=FOLDERS):
    files = [(path, *file) for path, file in snapshot.items()]
    articles = list(
        brute_force.parse_archive_articles(files, dict(folders), INGESTED_AT)
    )
    statuses = [
        (path, ticker, brute_force.decode_file(content)[1])
        for path, _, ticker, content in brute_force.get_mapped_files(
            files, dict(folders)
        )
    ]
    daily_features = brute_force.compute_daily_features(
        [article[2:] for article in articles], LEXICON
    )
    return articles, [row for row in statuses if row[2] != "ok"], daily_features


def assert_mirror_matches(mirror, snapshot, folders=FOLDERS):
    articles, rejects, daily_features = loaded(snapshot, folders)
    assert_rows_equal(mirror.articles(), articles)
    assert_rows_equal(mirror.rejects(), rejects)
    features_df = mirror.features.read().drop("updated_at")
    assert_rows_equal(
        features_df, [(*key, *values) for key, values in daily_features.items()]
    )


@pytest.fixture
def mirror(spark, tmp_path):
    lexicon = Lexicon(table(spark, "lexicon", LEXICON))
    return ArchiveMirror(spark, tmp_path / "mirror", lexicon, INGESTED_AT)


@pytest.fixture
def sync(spark, mirror, tmp_path_factory):
    def run_sync(snapshot, origin="table", run_time=JULY, folders=FOLDERS):
        folder_map = table(spark, "folder_map", folders)
        if origin == "table":
            return mirror.sync_table(
                make_files_table(spark, snapshot), folder_map, run_time
            )
        return mirror.sync_tree(
            write_files_tree(tmp_path_factory.mktemp("t"), snapshot),
            folder_map,
            run_time,
        )

    return run_sync


@pytest.mark.parametrize("origin", ["table", "tree"])
def test_sync_loads_and_rewrites_only_changed_data(mirror, sync, tmp_path, origin):
    sync(INITIAL_FILES, origin, JUNE)
    assert_mirror_matches(mirror, INITIAL_FILES)
    readers = mirror.articles, mirror.features.read
    unchanged_files = [reader(end="2024-03-01").inputFiles() for reader in readers]

    # Blank out files with unchanged size and mtime, so reloading one would fail the test.
    blanked_files = {
        path: (modified_at, b" " * len(content))
        for path, (modified_at, content) in UPDATED_FILES.items()
        & INITIAL_FILES.items()
    }
    changes_df = sync(UPDATED_FILES | blanked_files, origin, JULY)
    assert_mirror_matches(mirror, UPDATED_FILES)
    old = loaded(INITIAL_FILES)[2]
    new = loaded(UPDATED_FILES)[2]
    expected = {
        key: brute_force.classify_change(old.get(key), new.get(key))
        for key in old | new
    }
    assert {
        row[:2]: row[2] for row in collect_rows(mirror.report(changes_df))
    } == expected
    assert len(set(expected.values())) == 4
    expected_timestamps = [
        (*key, JUNE if expected[key] == "same" else JULY) for key in new
    ]
    assert_rows_equal(
        mirror.features.read().select("ticker", "date", "updated_at"),
        expected_timestamps,
    )
    for reader, files in zip(readers, unchanged_files):
        assert set(reader(end="2024-03-01").inputFiles()) == set(files)

    paths_before = set((tmp_path / "mirror").rglob("*"))
    assert (
        sync(UPDATED_FILES, origin).isEmpty()
        and set((tmp_path / "mirror").rglob("*")) == paths_before
    )


@pytest.mark.parametrize(
    "n_commits, then",
    [(1, INITIAL_FILES), (2, UPDATED_FILES), (2, INITIAL_FILES), (3, INITIAL_FILES)],
)
def test_next_sync_recovers_from_interrupted_sync(
    mirror, sync, monkeypatch, n_commits, then
):
    sync(INITIAL_FILES)
    original_commit = KeyedTable._commit
    completed_commits = []

    def commit_until_interrupted(*args):
        if len(completed_commits) == n_commits:
            raise KeyboardInterrupt
        completed_commits.append(original_commit(*args))

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(KeyedTable, "_commit", commit_until_interrupted)
        sync(UPDATED_FILES)
    sync(then)
    assert_mirror_matches(mirror, then)


def test_sync_handles_remapped_folders_and_emptied_archive(mirror, sync):
    assert sync({}).isEmpty()
    sync(INITIAL_FILES)
    remapped = [("acme", "000999"), ("idle", None), ("stray", "000500")]
    sync(INITIAL_FILES, folders=remapped)
    assert_mirror_matches(mirror, INITIAL_FILES, remapped)
    assert_rows_equal(sync({}).select("change").distinct(), [("removed",)])
    assert_mirror_matches(mirror, {})


def test_sync_detects_growth_with_same_mtime_and_fails_on_missing_root(
    spark, mirror, sync, tmp_path
):
    for n_articles in (2, 3_000):
        snapshot = {
            "data/acme/a.csv": (
                MAY,
                make_news_csv(*[(n % 3 + 1, "up") for n in range(n_articles)]),
            )
        }
        with setting(spark, "spark.sql.files.maxPartitionBytes", "16k"):
            sync(snapshot, "tree")
    with pytest.raises(FileNotFoundError):
        mirror.sync_tree(tmp_path / "lost", table(spark, "folder_map", FOLDERS), JULY)
    assert_mirror_matches(mirror, snapshot)


def test_cli_syncs_directory_and_exports_features(spark, url, tmp_path, capsys):
    files = {"news/data/acme/a.csv": make_news_csv((1, "x"), (2, "x"))}
    write_tree(tmp_path, {**files, "map.yml": b"folder_to_ticker:\n  acme: '007'\n"})
    lexicon_path = Path(__file__).parents[1] / "examples" / "lexicon.yml"
    path_args = [f"--news-root={tmp_path}/news", f"--folder-map={tmp_path}/map.yml"]
    for _ in range(2):
        cli.main(
            [
                "sync-news",
                *path_args,
                f"--lexicon={lexicon_path}",
                f"--mirror={tmp_path}/mirror",
            ]
        )
    assert capsys.readouterr().out == "ticker-days: 2 added\nticker-days: no change\n"
    export_args = ["export", "features", f"--database={url}", "--start=2024-03-02"]
    cli.main([*export_args, f"--store={tmp_path}/mirror/features"])
    exported_df = spark.read.jdbc(url, "news_daily_features")
    assert_rows_equal(exported_df.select("ticker", "news_count"), [("007", 1)])
    with pytest.raises(SystemExit, match="holds no table"):
        cli.main([*export_args, f"--store={tmp_path}/typo"])
