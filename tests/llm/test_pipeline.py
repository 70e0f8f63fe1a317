"""Test the corpus pipeline end to end, and each stage on edge-case inputs. The injected texts are synthetic."""

import pytest

import corpus_pipeline
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import assert_same_rows, collect_rows, create_df_from_ddl

DOCUMENTS_DDL = "doc_id bigint, text string, lang string"
BENCHMARK_ITEM = generate_text(25, 1000)
OTHER_SYLLABLES = ("sch", "ein", "ung", "ö", "pf", "heit")


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    create_df_from_ddl(
        spark, "item_id bigint, text string", [(0, BENCHMARK_ITEM)]
    ).write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def test_pipeline_keeps_only_clean_documents(spark, data_dir):
    clean_rows = [
        (
            (n, generate_text(3000, n), "aa")
            if n % 2
            else (n, generate_text(200, n, OTHER_SYLLABLES), "bb")
        )
        for n in range(30)
    ]
    texts_to_drop = [
        None,
        "12 34",
        clean_rows[0][1].replace(" ", "\n"),
        clean_rows[5][1] + " more",
        f"{generate_text(50, 99)} {BENCHMARK_ITEM}",
    ]
    # Appending the same word flips three bits of this text's fingerprint, one above the near-duplicate threshold.
    clean_rows.append((30, clean_rows[1][1] + " more", "aa"))
    rows = clean_rows + [(100 + n, text, None) for n, text in enumerate(texts_to_drop)]
    create_df_from_ddl(spark, DOCUMENTS_DDL, rows).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    result_df = corpus_pipeline.run(spark, data_dir)
    assert_same_rows(
        result_df.selectExpr("doc_id", "lossless", "n_tokens > 200"),
        [(n, True, True) for n in range(31)],
    )


@pytest.mark.parametrize(
    "name, kept",
    [
        ("language_id", [2, 3, 4, 5, 6]),
        ("exact_dedup", [0, 2, 4, 5, 6]),
        ("simhash_near_dedup", [0, 2, 4, 5, 6]),
        ("decontamination", [0, 1, 2, 3, 5, 6]),
    ],
)
def test_filter_stage_returns_edge_case_rows_unchanged(strained, data_dir, name, kept):
    texts = [
        None,
        "",
        generate_text(30, 1),
        generate_text(30, 1),
        BENCHMARK_ITEM,
        generate_text(30, 2),
        generate_text(100_000, 3),
    ]
    rows = [
        (doc_id, text, "aa") for doc_id, text in zip([0, 1, 2, 2, 2, None, 3], texts)
    ]
    docs = with_conflicting_columns(create_df_from_ddl(strained, DOCUMENTS_DDL, rows))
    stage = dict(corpus_pipeline.STAGES)[name]
    result_df = stage(strained, docs, data_dir)
    input_rows = collect_rows(docs)
    assert result_df.dtypes == docs.dtypes
    assert_same_rows(result_df, [input_rows[index] for index in kept])


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_returns_no_rows_for_empty_input(spark, data_dir, name, stage):
    assert (
        collect_rows(
            stage(
                spark,
                with_conflicting_columns(create_df_from_ddl(spark, DOCUMENTS_DDL, [])),
                data_dir,
            )
        )
        == []
    )


def test_tokenize_handles_null_and_duplicate_rows(spark, data_dir):
    docs = with_conflicting_columns(
        create_df_from_ddl(
            spark, DOCUMENTS_DDL, [(None, None, None), *[(1, "a", None)] * 2]
        )
    )
    encoded_df = corpus_pipeline.tokenize(spark, docs, data_dir).drop("ids")
    assert_same_rows(encoded_df, [(None, 0, True), (1, 1, True), (1, 1, True)])
