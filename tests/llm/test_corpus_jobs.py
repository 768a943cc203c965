"""Test the corpus jobs and pipeline against reference implementations and held-out labels."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests import brute_force
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from tests.llm.test_near_duplicates import brute_force_duplicate_groups
from tests.support import assert_matches_sql, collect_rows
from tickerloom.llm import jobs, jobs_sql
from tickerloom.llm.quality import CoTraining
from tickerloom.sources.tables import get_table_path
from tickerloom.workspace import materialize


def given(data_dir, table_name):
    return pq.read_table(get_table_path(data_dir, table_name)).to_pandas()


def join_ground_truth(result, data_dir, table_name):
    return result.toArrow().to_pandas().merge(given(data_dir, table_name), on="doc_id")


def test_near_duplicate_groups_match_reference_sql(spark, data_dir):
    groups = jobs.group_near_duplicates(spark, data_dir)
    assert_matches_sql(groups, jobs_sql.NEAR_DUPLICATE_GROUPS, data_dir)


def test_language_accuracy_on_held_out_data(spark, data_dir):
    rows = join_ground_truth(
        jobs.identify_languages(spark, data_dir), data_dir, "documents"
    )
    held_out = rows[rows["held_out"]]
    assert (
        len(held_out) > len(rows) / 4
        and (held_out["lang"] == held_out["lang_pred"]).mean() > 0.98
    )


def test_toxicity_auc_and_accuracy_on_held_out_data(spark, data_dir):
    held_out = join_ground_truth(
        jobs.score_toxicity(spark, data_dir), data_dir, "labels"
    ).query("held_out")
    assert brute_force.auc(held_out["score"], held_out["toxic"]) > 0.9
    assert (held_out["predicted"] == held_out["toxic"]).mean() > 0.95


def test_quality_accuracy_on_held_out_data(spark, data_dir):
    train_labels = jobs.read(spark, data_dir, "labels").where("doc_id % 2 = 0")
    scored = CoTraining().score(jobs.documents(spark, data_dir), train_labels)
    held_out = join_ground_truth(scored.where("doc_id % 2 = 1"), data_dir, "labels")
    assert (held_out["kept"] == held_out["quality"]).mean() > 0.97


def test_pipeline_writes_only_deduplicated_uncontaminated_docs_at_most_three_times(
    spark, tiny_dir
):
    docs = given(tiny_dir, "documents")
    items = given(tiny_dir, "benchmark")["text"]
    rows = list(zip(docs["doc_id"], docs["text"]))
    deduplicated_ids = {
        doc_id
        for doc_id, _, _, is_kept in brute_force_duplicate_groups(rows)
        if is_kept
    }
    clean_ids = {
        doc_id for doc_id, text in rows if not any(item in text for item in items)
    }
    assert len(deduplicated_ids) < len(rows) > len(clean_ids)
    output_counts = Counter(
        doc_id for doc_id, *_ in collect_rows(corpus_pipeline.run(spark, tiny_dir))
    )
    assert output_counts.keys() <= deduplicated_ids & clean_ids
    assert len(output_counts) > len(rows) / 2 and 1 < max(output_counts.values()) <= 3


@pytest.mark.parametrize("is_empty", [False, True])
def test_each_stage_handles_edge_case_rows(spark, tiny_dir, is_empty):
    leaked_text = given(tiny_dir, "benchmark")["text"][0]
    rows = [
        (1, generate_text(1, 80), "xx", "a"),
        (2, f"{generate_text(1, 80)} more", None, "a"),
        (3, leaked_text, "xx"),
    ]
    rows += [
        (4, "Η γρήγορη καφέ αλεπού"),
        *[(*row, f"of {row[0]}") for row in EDGE_CASE_ROWS],
    ]
    docs = documents(spark, [] if is_empty else rows)
    *cleaning_stages, (_, output_stage) = corpus_pipeline.STAGES
    id_counts = [Counter(doc_id for (doc_id,) in collect_rows(docs.select("doc_id")))]
    for _, stage in cleaning_stages:
        result = materialize(stage(spark, docs, tiny_dir))
        assert result.dtypes == docs.dtypes
        docs = result
        id_counts.append(
            Counter(doc_id for (doc_id,) in collect_rows(docs.select("doc_id")))
        )
    assert (
        Counter(
            doc_id for doc_id, *_ in collect_rows(output_stage(spark, docs, tiny_dir))
        )
        == id_counts[-1]
    )
    if not is_empty:
        dropped = [
            set(before - after) for before, after in zip(id_counts, id_counts[1:4])
        ]
        assert (
            dropped == [{4, -1, -2, -3, -4, None}, {2, -8, -9}, {3}]
            and id_counts[-1][1] == 3
        )


def test_keeps_all_texts_with_letters_when_no_language_is_labeled(spark, tiny_dir):
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, documents(spark, EDGE_CASE_ROWS), tiny_dir
    )
    assert filtered_df.count() == len(EDGE_CASE_ROWS) - 5
