"""Test decontamination against a brute-force edit-distance search. Items and their edited variants are synthetic."""

import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows
from tillhouse.llm import cgk, decontamination, queries
from tillhouse.llm.decontamination import (
    SearchConfig,
    contamination_report,
    drop_contaminated,
    find_leaks,
)


def create_benchmark_df(spark, texts):
    return create_documents_df(spark, texts).withColumnRenamed("doc_id", "item_id")


def reference_substring_distance(item, text):
    """Return the minimum edit distance between ``item`` and any contiguous span of ``text``."""
    costs = [0] * (len(text) + 1)
    for i, item_word in enumerate(item, start=1):
        prev_costs, costs = costs, [i]
        for j, text_word in enumerate(text):
            costs.append(
                min(
                    prev_costs[j] + (text_word != item_word),
                    prev_costs[j + 1] + 1,
                    costs[j] + 1,
                )
            )
    return min(costs)


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for index in sorted(rng.sample(range(len(words)), num_edits), reverse=True):
        words[index : index + 1] = rng.choice([[], ["xq"], ["xq", words[index]]])
    return " ".join(words)


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 3), min_size=1, max_size=8),
    st.lists(st.integers(1, 3), max_size=12),
)
def test_substring_distances_match_reference(item, text):
    patterns = np.array([item + [cgk.END] * 2])
    texts = np.array([[cgk.END, *text, cgk.END]])
    assert cgk.substring_distances(patterns, texts) == [
        reference_substring_distance(item, text)
    ]
    assert cgk.long_substring_distance(
        np.array(item), np.array(text)
    ) == reference_substring_distance(item, text)


def test_meets_target_recall_at_max_edit_distance(spark):
    rng = random.Random(3)
    items = [generate_text(rng.randint(10, 70), seed) for seed in range(60)]
    edited_items = [
        (n, apply_random_edits(item, len(item.split()) // 5, rng))
        for n, item in enumerate(items)
        for _ in range(10)
    ]
    texts = [
        f"{generate_text(rng.randint(0, 9), -n)} {edited_item} {generate_text(rng.randint(0, 9), -n - 0.5)}"
        for n, (_, edited_item) in enumerate(edited_items, 100)
    ]

    leaks = collect_rows(
        find_leaks(
            create_documents_df(spark, texts), create_benchmark_df(spark, items)
        ),
        "doc_id",
        "item_id",
        "edits",
    )
    assert len(leaks) >= SearchConfig().recall * len(texts)
    for doc_id, item_id, edits in leaks:
        assert item_id == edited_items[doc_id][0]
        assert edits == reference_substring_distance(
            items[item_id].split(), texts[doc_id].split()
        )


def test_block_search_matches_brute_force(strained):
    rng = random.Random(5)
    items = [generate_text(size, size) for size in (5, 6, 9, 14, 15, 30, 31, 200)]
    edited_items = [
        apply_random_edits(item, edits, rng)
        for item in items
        for edits in (0, 1, len(item.split()) // 2)
    ]
    texts = [f"{generate_text(20, 900)} {edited_item}" for edited_item in edited_items]
    texts += [" and ".join(items), generate_text(400, 901)]
    distances = {
        (doc_id, item_id): reference_substring_distance(item.split(), text.split())
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
    }
    expected = [
        (*pair, edits)
        for pair, edits in distances.items()
        if edits <= len(items[pair[1]].split()) // 5
    ]

    leaks_df = find_leaks(
        create_documents_df(strained, texts),
        create_benchmark_df(strained, items),
        SearchConfig(recall=0.999, block_bytes=1000),
    )
    assert_same_rows(leaks_df.select("doc_id", "item_id", "edits"), expected)


def test_verifies_long_item_without_truncation(spark):
    words = generate_text(20_000, 1).split()
    edited_words = [
        "xq" if index % 10 == 5 else word for index, word in enumerate(words)
    ]
    texts = [
        " ".join(variant)
        for variant in (
            ["before", *words],
            edited_words,
            words[4000:],
            words[4001:],
            words[:300],
        )
    ]
    leaks_df = find_leaks(
        create_documents_df(spark, texts), create_benchmark_df(spark, [" ".join(words)])
    )
    assert_same_rows(leaks_df.select("doc_id", "edits"), [(0, 0), (1, 2000), (2, 4000)])


def test_distinguishes_items_with_shared_template(spark):
    items = [
        f"{generate_text(12, 1)} {generate_text(8, seed)}" for seed in range(2, 3002)
    ]
    leaks_df = find_leaks(
        create_documents_df(spark, [items[7], f"{generate_text(12, 1)} " * 5]),
        create_benchmark_df(spark, items),
    )
    assert_same_rows(leaks_df.select("doc_id", "item_id"), [(0, 7)])


def test_low_memory_limit_does_not_affect_results(spark, monkeypatch):
    items = [
        f"{generate_text(16, 1)} {generate_text(4, seed)}" for seed in range(2, 42)
    ]
    docs = create_documents_df(
        spark,
        [f"{generate_text(n, -n)} {item}" for n, item in enumerate(items[:6])],
        partitions=1,
    )
    monkeypatch.setattr(decontamination, "_MATRIX_CELLS", 300)
    leaks_df = find_leaks(
        docs, create_benchmark_df(spark, items), SearchConfig(recall=0.999)
    ).select("doc_id", "item_id")
    assert_same_rows(
        leaks_df, [(doc_id, item_id) for doc_id in range(6) for item_id in range(40)]
    )


def test_handles_edge_case_rows(spark):
    item = "Which river crosses the Élan valley before it meets the sea?"
    words = generate_text(12, 1).split()
    items = [
        (1, item),
        (1, item),
        (2, None),
        (3, ""),
        (4, "?!"),
        (None, " ".join(words)),
        (6, "北京是中国的首都"),
    ]
    rows = [
        *enumerate(EDGE_CASE_TEXTS, 100),
        (
            1,
            "Quiz: WHICH river\ncrosses “the” élan valley — before it meets\u00a0the sea",
        ),
        (1, "a clean text with the id of another"),
        *[(None, item)] * 2,
        (2, " ".join(words[:6])),
        (3, " ".join(words[6:])),
        (4, f"{generate_text(700_000, 2)} {' '.join(words)}"),
        (5, "我知道北京是中国的首都。"),
    ]
    docs = with_conflicting_columns(create_documents_df(spark, rows, partitions=1))
    report = contamination_report(docs, create_benchmark_df(spark, items)).collect()
    assert len(report) == len(rows)
    expected = [
        (1, True, [1], 0),
        *[(None, True, [1], 0)] * 2,
        (4, True, [], 0),
        (5, True, [6], 0),
    ]
    assert_same_rows([row for row in report if row.contaminated], expected)


def test_handles_empty_input(spark):
    assert drop_contaminated(
        create_documents_df(spark, EDGE_CASE_TEXTS), create_benchmark_df(spark, [])
    ).count() == len(EDGE_CASE_TEXTS)
    assert (
        drop_contaminated(
            create_documents_df(spark, [None, ""]),
            create_benchmark_df(spark, ["an item"]),
        ).count()
        == 2
    )
    assert contamination_report(
        create_documents_df(spark, []), create_benchmark_df(spark, ["an item"])
    ).isEmpty()


def test_query_flags_all_verbatim_matches_in_sample_without_false_positives(
    spark, data_root
):
    items = dict(read_sample_rows(data_root, "benchmark", "item_id", "text"))
    texts = dict(read_sample_rows(data_root, "documents", "doc_id", "text"))
    report = queries.benchmark_leaks(spark, f"{data_root}/sf0.01").collect()
    assert len(report) == len(texts) and any(row.contaminated for row in report)
    for row in report:
        verbatim_ids = {
            item_id for item_id, item in items.items() if item in texts[row.doc_id]
        }
        assert verbatim_ids <= set(row.item_ids)
        for item_id in set(row.item_ids) - verbatim_ids:
            item, text = (
                re.findall(r"[^\W_]+", raw_text.lower())
                for raw_text in (items[item_id], texts[row.doc_id])
            )
            assert reference_substring_distance(item, text) <= len(item) // 5
