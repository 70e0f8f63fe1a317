"""Test model quality on held-out data and the handling of edge-case and empty input."""

import math
import random
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from tests.odd_tables import write_odd_tables
from tests.support import assert_same_rows, make_line, create_lines_df, collect_rows
from tillhouse.models import features, segments
from tillhouse.models.anomalies import score_unusual_receipts
from tillhouse.models.classifiers import predict_client_gender, predict_item_category
from tillhouse.models.features import build_share_vectors
from tillhouse.models.forecast import forecast_daily_amount
from tillhouse.models.recommendations import PRIOR_PURCHASES, recommend_items
from tillhouse.models.segments import segment_clients
from tillhouse.queries import models
from tillhouse.queries.inputs import staged_lines

MODELS = [
    predict_client_gender,
    predict_item_category,
    segment_clients,
    recommend_items,
    forecast_daily_amount,
    score_unusual_receipts,
]


def assert_every_fifth_is_held_out(result, key):
    labelled = result[result.label.notna()].sort_values(key)
    assert list(labelled.split) == [
        "train" if row_number % 5 else "test"
        for row_number in range(1, len(labelled) + 1)
    ]
    assert set(result[result.label.isna()].split) <= {"unlabelled"}


def compute_auc(result):
    female_scores, male_scores = (
        result.query("split == 'test'").groupby("label").p_female.get_group(label)
        for label in "FM"
    )
    assert len(female_scores) + len(male_scores) >= 50
    return (
        np.sign(np.subtract.outer(female_scores.values, male_scores.values)).mean() + 1
    ) / 2


def test_gender_model_meets_holdout_auc_threshold(spark, data_root):
    result = models.predict_client_gender(spark, f"{data_root}/sf0.01").toPandas()
    assert_every_fifth_is_held_out(result, "clientcode")
    assert result.p_female.between(0, 1).all()
    assert compute_auc(result) >= 0.85


def test_gender_model_uses_rare_categories_at_high_cardinality(spark):
    common_rows = [
        make_line(clientcode="0", gender=None, category_name1=f"common {n}")
        for n in range(1000)
    ] * 21
    rare_rows = [
        make_line(
            clientcode=f"c{n:03}", gender="FM"[n % 2], category_name1=f"rare {n % 16}"
        )
        for n in range(320)
    ]
    assert (
        compute_auc(
            predict_client_gender(
                create_lines_df(spark, common_rows + rare_rows)
            ).toPandas()
        )
        == 1
    )


def test_holdout_labels_do_not_leak_into_gender_model(spark):
    def predict_probabilities(held_out_gender):
        genders = ["F", "M", "F", "M", held_out_gender]
        rows = [
            make_line(clientcode=str(n), gender=gender, category_name1="AB"[n % 2])
            for n, gender in enumerate(genders)
        ]
        return collect_rows(
            predict_client_gender(create_lines_df(spark, rows)),
            "clientcode",
            "p_female",
        )

    assert_same_rows(predict_probabilities("F"), predict_probabilities("M"))


@pytest.mark.parametrize("scale, accuracy", [("sf0.01", 0.55), ("sf0.1", 0.8)])
def test_category_model_meets_holdout_accuracy_threshold(
    spark, data_root, scale, accuracy
):
    result = models.predict_item_category(spark, f"{data_root}/{scale}").toPandas()
    assert_every_fifth_is_held_out(result, "itemcode")
    assert set(result.predicted) <= set(result.query("split == 'train'").label)
    assert result.query("split == 'test'").eval("predicted == label").mean() >= accuracy


@pytest.mark.parametrize(
    "column, form", [("brand", "Maker {}"), ("itemname", "Model {}00")]
)
def test_predicts_category_from_brand_or_numeric_token_alone(spark, column, form):
    class_ids = [0, 0, 0, 0, 0, 1, 2] * 43
    rows = [
        make_line(
            itemcode=f"I{n:03}", category_name1="ABC"[k], **{column: form.format(k)}
        )
        for n, k in enumerate(class_ids)
    ]
    held_out = (
        predict_item_category(create_lines_df(spark, rows))
        .toPandas()
        .query("split == 'test'")
    )
    assert len(held_out) == 60 and (held_out.predicted == held_out.label).all()


def test_single_class_training_data_gives_constant_predictions(spark):
    rows = [
        make_line(),
        make_line(itemcode="I2", clientcode="2", category_name1="N/A"),
        make_line(clientcode="2", gender="M"),
    ]
    assert_same_rows(
        predict_item_category(create_lines_df(spark, rows)),
        [("I1", "Food", "train", "Food"), ("I2", None, "unlabelled", "Food")],
    )
    genders_df = predict_client_gender(create_lines_df(spark, rows))
    assert_same_rows(
        genders_df, [("100", "F", "train", 1.0), ("2", None, "unlabelled", 1.0)]
    )


def test_segments_are_compact_with_exact_centroid_distances(spark, data_root):
    result = (
        models.segment_clients(spark, f"{data_root}/sf0.01")
        .toPandas()
        .set_index("clientcode")
        .sort_index()
    )
    lines = pd.read_parquet(f"{data_root}/sf0.01/temp_data.parquet").query(
        "category_name1 != ''"
    )
    counts = pd.crosstab(lines.clientcode, lines.category_name1)
    profiles = counts.div(counts.sum(axis=1), axis=0)
    assert dict(result.line_count) == dict(counts.sum(axis=1)) and set(
        result.segment
    ) == set(range(5))

    centroids = profiles.groupby(result.segment).mean()
    distances = np.linalg.norm(profiles.values[:, None] - centroids.values, axis=2)
    assert np.allclose(
        distances[np.arange(len(result)), result.segment], result.distance, atol=1e-7
    )
    assert (distances.argmin(axis=1) == result.segment).mean() >= 0.95
    assert (result.distance**2).sum() <= 0.75 * (
        (profiles - profiles.mean()) ** 2
    ).values.sum()


def test_segmentation_uses_rare_categories_at_high_cardinality(spark):
    common_rows = [
        make_line(clientcode="0", category_name1=f"common {n}") for n in range(1000)
    ] * 31
    rare_rows = [
        make_line(clientcode=f"c{n}", category_name1=f"rare {n % 5}")
        for n in range(150)
    ]
    result = (
        segment_clients(create_lines_df(spark, common_rows + rare_rows))
        .where("clientcode <> '0'")
        .toPandas()
    )
    assert (
        len(set(zip(result.clientcode.str[1:].astype(int) % 5, result.segment)))
        == result.segment.nunique()
        == 5
    )


def test_segmentation_handles_fewer_profiles_than_segments_and_logs_non_convergence(
    spark, monkeypatch, caplog
):
    lines_df = create_lines_df(
        spark,
        [make_line(clientcode=str(n), category_name1="AB"[n % 2]) for n in range(20)],
    )
    assert set(collect_rows(segment_clients(lines_df), "segment", "distance")) == {
        (0, 0.0),
        (1, 0.0),
    }
    assert "did not converge" not in caplog.text
    for module in (features, segments):
        monkeypatch.setattr(module, "MAX_ITERATIONS", 1)
    segment_clients(lines_df)
    assert "did not converge" in caplog.text


def test_share_vectors_have_one_dimension_per_token(spark):
    counts_df = spark.range(4000).selectExpr(
        "'client' AS key", "CAST(id AS string) AS token", "1L AS count"
    )
    (row,) = build_share_vectors(counts_df, "key").collect()
    assert row.total == 4000 and list(row.features.toArray()) == [1 / 4000] * 4000


def test_recommendations_outperform_popularity_baseline(spark, data_root):
    result = models.recommend_items(spark, f"{data_root}/sf0.1").toPandas()
    lines = pd.read_parquet(f"{data_root}/sf0.1/temp_data.parquet").dropna(
        subset=["clientcode", "itemcode", "date_"]
    )
    lines = lines[(lines.amount > 0) & np.isfinite(lines.amount)]
    is_held_out = lines.date_ >= lines.date_.max().normalize() - timedelta(days=55)
    train_lines = lines[~is_held_out]
    test_purchases = set(
        zip(lines[is_held_out].clientcode, lines[is_held_out].itemcode)
    )

    recs_by_client = result.sort_values("position").groupby("clientcode")
    assert set(recs_by_client.groups) == set(train_lines.clientcode) and set(
        result.itemcode
    ) <= set(train_lines.itemcode)
    assert (
        recs_by_client.itemcode.nunique() == 10
    ).all() and recs_by_client.score.is_monotonic_decreasing.all()

    best_sellers = (
        train_lines.groupby("itemcode").clientcode.nunique().nlargest(10).index
    )
    baseline_hits = sum(
        (client, item) in test_purchases
        for client in recs_by_client.groups
        for item in best_sellers
    )
    assert (
        len(test_purchases & set(zip(result.clientcode, result.itemcode)))
        >= 1.1 * baseline_hits
    )


def test_recommendations_match_brute_force_scoring(strained):
    rng = random.Random(2)
    purchases = {
        (f"c{rng.randrange(12)}", f"i{int(rng.random() ** 2 * 40)}", rng.randint(1, 9))
        for _ in range(150)
    }
    rows = [
        make_line(
            clientcode=client,
            itemcode=item,
            category_name1=item[-1],
            date_=datetime(2023, 1, day),
        )
        for client, item, day in purchases
    ]
    counts = (
        pd.DataFrame(list(purchases), columns=["client", "item", "day"])
        .groupby(["client", "item"])
        .size()
    )
    counts = counts.unstack(fill_value=0)
    popularity = counts.sum() / len(purchases)
    category = counts.columns.str[-1]
    category_share = popularity.groupby(category).transform("sum")
    category_counts = counts.T.groupby(category).transform("sum").T
    scores = (category_counts + PRIOR_PURCHASES * category_share).div(
        counts.sum(axis=1) + PRIOR_PURCHASES, axis=0
    )
    scores *= (counts + PRIOR_PURCHASES * popularity / category_share) / (
        category_counts + PRIOR_PURCHASES
    )

    expected = [
        (client, *ranked)
        for client, row in scores.iterrows()
        for ranked in enumerate(row.nlargest(3), start=1)
    ]
    recommendations_df = recommend_items(
        create_lines_df(strained, rows), count=3, held_out_days=0
    )
    assert_same_rows(recommendations_df.drop("itemcode"), expected)


def test_forecast_outperforms_mean_baseline(spark, data_root):
    result = models.forecast_daily_amount(spark, f"{data_root}/sf0.1").toPandas()
    assert len(result) == 28
    assert (result.forecast - result.actual).abs().mean() <= 0.6 * (
        result.baseline - result.actual
    ).abs().mean()


def test_forecast_captures_weekly_seasonality_without_leakage(spark):
    monday = datetime(2023, 1, 2)
    rows = [
        make_line(date_=monday + timedelta(days=day), amount=1.0 + day % 7)
        for day in range(56)
    ]
    rows.append(make_line(date_=monday + timedelta(days=83), amount=1000.0))
    expected = [
        (
            (monday + timedelta(days=day)).date(),
            1000.0 * (day == 83),
            4.0,
            1.0 + day % 7,
        )
        for day in range(56, 84)
    ]
    assert_same_rows(forecast_daily_amount(create_lines_df(spark, rows)), expected)


def test_injected_anomalies_score_highest_with_correct_reason(spark):
    rng = random.Random(4)
    amounts = [rng.choice([1.0, 2.0, 3.0]) for _ in range(300)]
    rows = [
        make_line(ficheno=f"F{n}", amount=amount, linenettotal=3 * amount)
        for n, amount in enumerate(amounts)
    ]
    rows += [
        make_line(ficheno="price_doublings", price=0.03, linenettotal=0.06),
        make_line(ficheno="returned_value", amount=-2.0, linenettotal=-6.0),
        make_line(ficheno="total_mismatch", linenettotal=60.0),
        make_line(ficheno="seconds_per_line", startdate=datetime(2017, 1, 1)),
        make_line(
            ficheno="seconds_backward",
            startdate=make_line()["enddate"],
            enddate=make_line()["startdate"],
        ),
        make_line(ficheno="free_lines", price=0.0, linenettotal=0.0),
    ]
    top_anomalies = (
        score_unusual_receipts(create_lines_df(spark, rows))
        .toPandas()
        .nlargest(6, "score")
    )
    assert list(top_anomalies.ficheno) == list(top_anomalies.main_reason)


@pytest.mark.parametrize("model", MODELS, ids=lambda model: model.__name__)
def test_output_is_finite_for_edge_cases_and_empty_for_empty_input(
    spark, tmp_path, model
):
    write_odd_tables(tmp_path)
    lines_df = staged_lines(spark, str(tmp_path))
    rows = collect_rows(model(lines_df).drop("label", "predicted"))
    assert rows and not any(value is None for row in rows for value in row)
    assert all(
        math.isfinite(value)
        for row in rows
        for value in row
        if isinstance(value, float)
    )
    assert model(lines_df.limit(0)).isEmpty()
