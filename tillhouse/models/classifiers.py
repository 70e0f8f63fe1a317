"""Classifiers that impute dimension attributes: client gender from purchases, and item category from its name.

Both return every code with its ``label`` and ``split``, so they can be evaluated on the held-out 'test' rows.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    floor,
    isnotnull,
    lit,
    log2,
    lower,
    min_by,
    regexp_extract_all,
    struct,
    try_divide,
    when,
)

from tillhouse.functions.cleaning import null_if_empty, null_if_placeholder
from tillhouse.functions.measures import is_positive
from tillhouse.models.features import (
    MAX_ITERATIONS,
    get_unanimous_labels,
    warn_if_not_converged,
    build_share_vectors,
    with_train_test_split,
)
from tillhouse.operators.joins import HotKeys, lookup_join
from tillhouse.session import run_concurrently, materialize
from tillhouse.tables import CATEGORY_COLUMNS

# Pseudo-count added to each client's line total, to shrink the shares of clients with few lines.
_PRIOR_LINES = 5

# Pseudo-count added to each word's item count, to down-weight the votes of rare words.
_PRIOR_ITEMS = 4

# Votes are raised to this power, so that one highly predictive word outweighs many weak ones.
_VOTE_POWER = 4


def predict_client_gender(lines: DataFrame) -> DataFrame:
    """Predict ``p_female`` for each client code by logistic regression on its category shares.

    The ``label`` is 'F' or 'M' if the client's lines contain exactly one of the two.
    """
    valid_lines = lines.filter(isnotnull("clientcode"))
    gender = when(col("gender").isin("F", "M"), col("gender"))
    clients, vectors = run_concurrently(
        lines.sparkSession,
        lambda: with_train_test_split(
            get_unanimous_labels(valid_lines, "clientcode", gender), "clientcode"
        ),
        lambda: build_share_vectors(
            materialize(_category_counts(valid_lines)), "clientcode", _PRIOR_LINES
        ),
    )
    clients = clients.withColumn("female", (col("label") == "F").cast("double"))

    (female_share,) = clients.filter(_is_training()).agg(avg("female")).first()
    if female_share in (None, 0, 1):
        constant = lit(0.5 if female_share is None else female_share)
        return clients.select(
            "clientcode", "label", "split", constant.alias("p_female")
        )

    # Force a sort-merge join: Spark estimates the vectors' size from the much smaller counts and would broadcast them.
    examples = materialize(clients.join(vectors.hint("merge"), "clientcode"))
    estimator = LogisticRegression(
        labelCol="female", regParam=1e-3, standardization=False, maxIter=MAX_ITERATIONS
    )
    model = estimator.fit(examples.filter(_is_training()))
    warn_if_not_converged("gender model", model.summary.totalIterations)
    scored = model.transform(examples)
    return scored.select(
        "clientcode",
        "label",
        "split",
        vector_to_array("probability")[1].alias("p_female"),
    )


def predict_item_category(lines: DataFrame) -> DataFrame:
    """Return a ``predicted`` top-level category for each item code, from its name tokens, brand and price band.

    The ``label`` is the item's top-level category if its lines contain exactly one. Each word votes for the
    labels it co-occurs with more often than expected by chance. The model is a table of those votes, so training
    and scoring are joins that scale to any vocabulary size. Items without votes get the majority class.
    """
    valid_lines = lines.filter(isnotnull("itemcode"))
    items = with_train_test_split(
        get_unanimous_labels(
            valid_lines, "itemcode", null_if_placeholder(col("category_name1"))
        ),
        "itemcode",
    )

    training = items.filter(_is_training()).drop("split")
    label_counts = materialize(training.groupBy("label").agg(count("*").alias("size")))
    total, majority_label = label_counts.agg(
        F.sum("size"), _argmax_label("size")
    ).first()

    words = materialize(_tokenize_items(valid_lines))
    hot_keys = HotKeys(words, ["itemcode"], ["word"])
    priors = label_counts.select("label", (col("size") / total).alias("prior"))
    votes = materialize(
        _compute_word_votes(
            lookup_join(words, training, ["itemcode"], hot=hot_keys), priors
        )
    )
    vote_totals = (
        lookup_join(words, votes, ["word"], hot=hot_keys)
        .groupBy("itemcode", "label")
        .agg(F.sum("vote").alias("votes"))
    )
    predictions = vote_totals.groupBy("itemcode").agg(
        _argmax_label("votes").alias("predicted")
    )
    return items.join(predictions, "itemcode", "left").withColumn(
        "predicted", coalesce("predicted", lit(majority_label))
    )


def _compute_word_votes(examples: DataFrame, priors: DataFrame) -> DataFrame:
    """Compute a ``vote`` per ``word`` and ``label`` from the smoothed lift (P(label | word) - prior) / (1 - prior)."""
    counts = materialize(examples.groupBy("word", "label").count())
    word_totals = counts.groupBy("word").agg(F.sum("count").alias("items"))
    excess = col("count") - col("items") * col("prior")
    lift = try_divide(excess, (col("items") + _PRIOR_ITEMS) * (1 - col("prior")))
    predictive_pairs = lookup_join(
        counts.join(word_totals, "word"),
        priors,
        ["label"],
        hot=HotKeys(counts, ["label"]),
    ).filter(lift > 0)
    # Cast to decimal so that vote sums do not depend on row order.
    return predictive_pairs.select(
        "word", "label", (lift**_VOTE_POWER).cast("decimal(13, 12)").alias("vote")
    )


def _argmax_label(score_col: str) -> Column:
    return min_by("label", struct(-col(score_col), "label"))


def _category_counts(lines: DataFrame) -> DataFrame:
    """Count lines per client and second-level category."""
    path = concat_ws(
        " > ", *(coalesce(col(level), lit("")) for level in CATEGORY_COLUMNS[:2])
    )
    return lines.groupBy("clientcode", path.alias("token")).count()


def _tokenize_items(lines: DataFrame) -> DataFrame:
    """Return one row per item and distinct ``word``: the words and numbers in its names, its brands and price bands."""
    price_band = when(is_positive(col("price")), floor(log2("price"))).cast("string")
    variants = lines.select(
        "itemcode",
        "itemname",
        "brandcode",
        lower("brand").alias("brand"),
        price_band.alias("band"),
    )
    name_tokens = regexp_extract_all(
        lower(coalesce("itemname", lit(""))), lit(r"[\p{L}\p{M}]+|\p{N}+"), 0
    )
    attribute_tokens = (
        concat(lit(f"{name} "), null_if_empty(col(name)))
        for name in ("brandcode", "brand", "band")
    )
    words = variants.distinct().select(
        "itemcode", explode(concat(name_tokens, array(*attribute_tokens))).alias("word")
    )
    return words.filter(isnotnull("word")).distinct()


def _is_training() -> Column:
    return col("split") == "train"
