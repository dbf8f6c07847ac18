"""End-to-end tests of the pipeline from documents to packed sequences. Injected texts and credentials are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from airmart.llm import queries, tables
from airmart.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    with_conflicting_columns,
)
from tests.support import column


@pytest.fixture(scope="module", autouse=True)
def models_fitted_once(spark, medium_tables):
    with pytest.MonkeyPatch.context() as patch:
        for name in ("quality_model", "toxicity_model"):
            patch.setattr(
                queries,
                name,
                lambda *_, model=getattr(queries, name)(spark, medium_tables): model,
            )
        yield


def run_stages(spark, docs_df, data_dir) -> list:
    results = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir)))
    assert all(df.dtypes == docs_df.dtypes for df in results[:-1])
    return results[1:]


def test_each_stage_handles_its_target_case_and_preserves_clean_documents(
    spark, medium_tables
):
    labelled_df = tables.read_documents(spark, medium_tables).join(
        tables.labels(spark, medium_tables), "doc_id"
    )
    clean_predicate = "quality = 1 AND toxic = 0 AND lang = 'en' AND n_chars BETWEEN 1500 AND 2500 AND text NOT RLIKE '[0-9]'"
    first, second, third, fourth = column(
        labelled_df.filter(clean_predicate).orderBy("doc_id").limit(4), "text"
    )
    injected_texts = [
        "BUY!! " * 90,
        third.replace(". ", " idiot. "),
        f"{first} too",
        f"{fourth} password=hunter22",
    ]
    docs_df = with_conflicting_columns(
        make_documents(
            spark, [first, second, *injected_texts, {"doc_id": 1, "text": second}]
        )
    )

    high_quality_df, non_toxic_df, deduplicated_df, redacted_df, packed_df = run_stages(
        spark, docs_df, medium_tables
    )
    assert sorted(column(high_quality_df, "doc_id")) == [0, 1, 1, 3, 4, 5]
    assert sorted(column(non_toxic_df, "doc_id")) == [0, 1, 1, 4, 5]
    assert sorted(column(deduplicated_df, "doc_id")) == [0, 1, 5]
    assert collect_by_id(redacted_df, "text") == {
        0: first,
        1: second,
        5: f"{fourth} [REDACTED]",
    }
    assert collect_by_id(redacted_df, "n_chars") == {
        doc_id: len(text) for doc_id, text in collect_by_id(redacted_df, "text").items()
    }
    assert set(column(packed_df, "doc_id")) == {0, 1, 5}


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_edge_case_rows(spark, medium_tables, name):
    docs_df = make_documents(
        spark,
        [
            *EDGE_CASE_TEXTS,
            *[dict.fromkeys(("doc_id", "text", "lang", "source", "n_chars"))] * 2,
        ],
    )
    output_ids = column(
        dict(corpus_pipeline.STAGES)[name](spark, docs_df, medium_tables), "doc_id"
    )
    assert set() < set(output_ids) <= set(column(docs_df, "doc_id"))


def test_handles_empty_input(spark, medium_tables):
    assert not any(
        df.count() for df in run_stages(spark, make_documents(spark, []), medium_tables)
    )


def test_filtering_agrees_with_labels_on_most_stored_documents(spark, medium_tables):
    packed_ids = set(column(corpus_pipeline.run(spark, medium_tables), "doc_id"))
    labels = tables.labels(spark, medium_tables).collect()
    confusion_matrix = Counter(
        (row.quality == 1 and row.toxic == 0, row.doc_id in packed_ids)
        for row in labels
    )
    assert confusion_matrix[True, True] > 5 * confusion_matrix[True, False]
    assert confusion_matrix[False, False] > 4 * confusion_matrix[False, True]
