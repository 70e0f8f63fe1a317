"""URL filtering by explicit rules and by a tree of path templates learned from labelled pages. Native Spark only.

Each host has a prefix tree, built one path segment at a time. Numbers and hexadecimal ids are replaced with
placeholders up front. Rare branches, and those whose bad-page rate does not differ significantly from their
siblings', merge into '*'. Significant branches keep their name, or merge as '{first..last}' if their rates
are similar. Merging branches also merges their subtrees. A template's purity is its bad-page rate, smoothed
toward its parent's. The tree is built from aggregated counts, so a host's pages are never collected.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    format_string,
    get,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    split,
    sqrt,
    struct,
    translate,
    try_divide,
    when,
    zeroifnull,
)

from tillhouse.llm.documents import text_or_empty
from tillhouse.operators.joins import lookup_join
from tillhouse.session import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HEX_ID_PATTERN = r"\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}|\p{XDigit}{16,}"
_COUNT_COLUMNS = ("pages", "labelled", "bad")
# Bucket width: bad-page rates are considered similar if they round to the same multiple of this.
_SHARE_STEP = 0.25


class UrlRule(NamedTuple):
    """An allow or block rule for a lowercase host and its subdomains, matching paths that start with ``path``."""

    verdict: str
    host: str
    path: str


class TreeSettings(NamedTuple):
    """Settings for building and classifying path templates.

    Attributes:
        min_pages: a segment that appears on fewer pages of its branch becomes a wildcard.
        min_z: the z-score a branch's bad-page rate must exceed, relative to its siblings', to stay separate.
        smoothing: the weight of the parent's purity, as a pseudo-count of labels.
        max_purity: templates with a higher purity are rejected.
        max_depth: the maximum tree depth. The last level treats the rest of a deeper path as one segment.
    """

    min_pages: int = 5
    min_z: float = 2.5
    smoothing: float = 8.0
    max_purity: float = 0.7
    max_depth: int = 6


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity``.

    ``pages`` has ``page_id``, ``url`` and the label ``is_bad`` (null if unknown); other columns are ignored.
    The longest matching rule applies, and 'block' wins ties. If no rule matches, a page is blocked when its
    template is rejected. Without labels, no template is rejected. A URL that is null or lacks '://' gets an
    empty host and path and is classified as usual. Duplicate rows are each counted and classified. Empty input
    gives empty output.
    """
    host, path = extract_host_and_path(text_or_empty("url"))
    parsed = pages.select(
        "page_id",
        host.alias("host"),
        path.alias("path"),
        _normalize_path(path).alias("shape"),
        "is_bad",
    )
    scored = lookup_join(
        parsed.drop("is_bad"), build_path_templates(parsed, settings), ["host", "shape"]
    )
    rule = _match_longest_rule(col("host"), col("path"), rules)
    verdict = coalesce(
        rule.verdict, when(col("purity") > settings.max_purity, BLOCK).otherwise(ALLOW)
    )
    return scored.select(
        "page_id",
        "host",
        "path",
        rule.rule.alias("rule"),
        verdict.alias("verdict"),
        "template",
        "purity",
    )


def extract_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host after the first '://', and the path without query or fragment."""
    host, path = (
        regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    return translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()), path


def build_path_templates(pages: DataFrame, settings: TreeSettings) -> DataFrame:
    """Learn a ``template`` and ``purity`` for each ``host`` and ``shape`` from the pages' ``is_bad`` labels."""
    is_bad = col("is_bad").cast("boolean")
    counts = (
        count("*").alias("pages"),
        count(is_bad).alias("labelled"),
        count_if(is_bad).alias("bad"),
    )
    segments = split("shape", "/", settings.max_depth + 1).alias("segments")
    shapes = materialize(
        pages.groupBy("host", "shape").agg(*counts).select("*", segments)
    )
    num_levels, num_labelled, num_bad = shapes.agg(
        F.max(size("segments")), F.sum("labelled"), F.sum("bad")
    ).first()

    # Cap the prior so that the corpus-wide bad-page rate alone never rejects a host with no labels.
    prior = (
        min(num_bad / num_labelled, settings.max_purity / 2) if num_labelled else 0.0
    )
    roots = (
        shapes.groupBy("host")
        .agg(*_sum_count_columns())
        .select("host", _build_node_struct(lit(""), lit(prior), settings).alias("node"))
    )
    shape_nodes = materialize(lookup_join(shapes, roots, ["host"]))
    for level in range(1, num_levels or 0):
        shape_nodes = materialize(_descend_tree_level(shape_nodes, level, settings))
    return shape_nodes.select("host", "shape", "node.template", "node.purity")


def _descend_tree_level(
    shapes: DataFrame, level: int, settings: TreeSettings
) -> DataFrame:
    """Advance each shape's ``node`` to the child for its next path segment, if it has one."""
    with_segment = shapes.select(
        "*",
        col("node.template").alias("parent"),
        get("segments", level).alias("segment"),
    )
    branches = (
        with_segment.filter("segment IS NOT NULL")
        .groupBy("host", "parent", "node", "segment")
        .agg(*_sum_count_columns())
    )
    keep_separate = (col("pages") >= settings.min_pages) & (
        expr("pages = node.pages") | _differs_significantly(settings.min_z)
    )
    rate_bucket = F.round(zeroifnull(try_divide("bad", "labelled")) / _SHARE_STEP).cast(
        "string"
    )
    branches = branches.withColumn(
        "kin", when(keep_separate, rate_bucket).otherwise("*")
    )

    first, last = F.min("segment"), F.max("segment")
    range_name = format_string("{%s..%s}", first, last)
    name = when(col("kin") == "*", "*").when(first == last, first).otherwise(range_name)
    merged = branches.groupBy("host", "parent", "node", "kin").agg(
        name.alias("name"), *_sum_count_columns()
    )
    child = _build_node_struct(
        concat_ws("/", "parent", "name"), col("node.purity"), settings
    ).alias("child")
    join_keys = ["host", "parent", "kin"]
    edges = lookup_join(
        branches.select(*join_keys, "segment"),
        merged.select(*join_keys, child),
        join_keys,
    )
    with_child = lookup_join(with_segment, edges, ["host", "parent", "segment"], "left")
    return with_child.withColumn("node", coalesce("child", "node")).select(
        shapes.columns
    )


def _differs_significantly(min_z: float) -> Column:
    """Run a two-proportion z-test of a branch against the rest of its parent ``node``; null if either has no labels."""
    n_branch = col("labelled")
    n_siblings = col("node.labelled") - col("labelled")
    pooled = try_divide("node.bad", "node.labelled")
    rate_diff = try_divide("bad", n_branch) - try_divide(
        col("node.bad") - col("bad"), n_siblings
    )
    variance = (
        pooled
        * (1 - pooled)
        * (try_divide(lit(1), n_branch) + try_divide(lit(1), n_siblings))
    )
    return F.abs(rate_diff) > min_z * sqrt(variance)


def _build_node_struct(
    template: Column, parent_purity: Column, settings: TreeSettings
) -> Column:
    purity = (col("bad") + settings.smoothing * parent_purity) / (
        col("labelled") + settings.smoothing
    )
    return struct(template.alias("template"), *_COUNT_COLUMNS, purity.alias("purity"))


def _sum_count_columns() -> list[Column]:
    return [F.sum(name).alias(name) for name in _COUNT_COLUMNS]


def _normalize_path(path: Column) -> Column:
    """Replace hex ids with '{id}' and numbers with '{n}', and escape '*' so it is not read as a wildcard."""
    escaped = replace(path, lit("*"), lit(r"\*"))
    return regexp_replace(
        regexp_replace(escaped, _HEX_ID_PATTERN, "{id}"), "[0-9]+", "{n}"
    )


def _match_longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """Return the longest matching rule as a struct of ``rule`` (host plus path) and ``verdict``, or null."""
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a rule's verdict is '{ALLOW}' or '{BLOCK}'")
    matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (len(rule.host + rule.path), rule.verdict == BLOCK),
            reverse=True,
        )
    ]
    return coalesce(*matches, lit(None).cast("struct<rule: string, verdict: string>"))
