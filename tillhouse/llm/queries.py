"""Queries that run each corpus operator on the full tables in a data directory. Each takes ``(spark, data_dir)``.

Large outputs are summarized as counts and digests so that results can be compared across runs.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    bool_or,
    col,
    concat_ws,
    get,
    lit,
    lower,
    lpad,
    octet_length,
    regexp_extract_all,
    sha2,
    size,
    transform,
    try_element_at,
    when,
)

from tillhouse.llm import (
    bpe,
    chat,
    decontamination,
    exact_dedup,
    language,
    personal_data,
    repeats,
    simhash,
    urls,
    warc,
)
from tillhouse.llm.inputs import (
    is_held_out,
    fit_on_training_split,
    multilingual_tokenizer,
    read_table,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.session import materialize, create_scratch_folder

URL_RULES = (
    urls.UrlRule(urls.ALLOW, "com", "/"),
    urls.UrlRule(urls.BLOCK, "example.com", "/en/"),
    urls.UrlRule(urls.ALLOW, "www.example.com", "/en/"),
    urls.UrlRule(urls.BLOCK, "net", "/es/"),
    urls.UrlRule(urls.BLOCK, "net", "/fr/"),
)

# Pages have no capture timestamp, so use a fixed one to keep the archives reproducible.
CAPTURE_TIME = datetime(2024, 1, 1)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token IDs and decoded bytes."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.round_trip(docs, multilingual_tokenizer()).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("bytes", 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest ID in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items found in each document, allowing edits to at most 20% of an item's words."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.contamination_report(docs, benchmark)


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every conversation from each participant's perspective, with loss masks for training."""
    return chat.render_perspectives(read_table(spark, data_dir, "conversations"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using ``URL_RULES``, falling back to its path template.

    The last number in a page's path is its document ID. A page is flagged ``is_bad`` if that
    document is labelled toxic or low quality.
    """
    is_bad = bool_or((col("quality") == 0) | (col("toxic") == 1)).alias("is_bad")
    labels = read_table(spark, data_dir, "labels").groupBy("doc_id").agg(is_bad)
    _, path = urls.extract_host_and_path(col("url"))
    doc_id = try_element_at(
        regexp_extract_all(path, lit("[0-9]+"), 0), lit(-1)
    ).try_cast("long")
    pages = read_table(spark, data_dir, "pages").select(
        "page_id", "url", doc_id.alias("doc_id")
    )
    return urls.classify_urls(
        materialize(lookup_join(pages, labels, ["doc_id"], "left")), URL_RULES
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of 400+ bytes, returning each document's removal counts and remaining-text digest.

    ``n_passage_bytes`` counts the bytes in duplicate passages of over 50 words, even those too short to be removed.
    """
    cleaned = repeats.remove_repeats(
        read_table(spark, data_dir, "documents"), passage_words=repeats.PASSAGE_WORDS
    )
    passage_bytes = aggregate(
        "passages",
        lit(0).cast("long"),
        lambda total, span: total + span.end - span.start,
    )
    return cleaned.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        passage_bytes.alias("n_passage_bytes"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and whether it was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    predictions = language.identify_language(docs, fit_on_training_split(docs))
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's scored PII spans, plus counts and a digest of those from ``certain`` detectors."""
    certain_kinds = [
        detector.kind for detector in personal_data.DETECTORS if detector.certain
    ]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return personal_data.find_personal_data(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in certain_kinds
        ),
        sha2(serialize_spans(filter_spans(*certain_kinds)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
        col("spans.score").alias("scores"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its duplicate group, comparing whitespace-normalized text."""
    groups = exact_dedup.find_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select(
        "doc_id", "keep_id", "group_size", "kept", col("sha256").alias("text_sha256")
    )


EXACT_DUPLICATES_SQL = r"""
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = min(doc_id) OVER copies AS kept, sha256(content) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content FROM documents)
WINDOW copies AS (PARTITION BY content)
"""


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC, then read back each page's payload size, digest and any reference to its original page."""
    archive_dir = f"{create_scratch_folder(spark, 'archives')}/pages"
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir, CAPTURE_TIME)
    payload = col("payload")
    metrics = {
        "payload_bytes": octet_length(payload).cast("long"),
        "payload_digest": warc.payload_digest(payload),
    }
    records = warc.read_records(spark, archive_dir).withColumns(metrics)
    page_id = (
        warc.extract_header_field(col("head"), warc.PAGE_ID_FIELD)
        .cast("long")
        .alias("page_id")
    )
    records = records.select(
        "record_type", "record_id", "concurrent_to", "refers_to", page_id, *metrics
    )

    captures = warc.assemble_captures(materialize(records))
    captures = materialize(
        captures.select("response", get("metadata", 0).page_id.alias("page_id"))
    )
    resolved = warc.resolve_revisits(
        captures, col("page_id"), *(col(f"response.{name}") for name in metrics)
    )
    return resolved.select(
        "page_id",
        *(f"original.{name}" for name in metrics),
        "response.record_type",
        when(
            col("response.record_type") == warc.REVISIT, col("original.page_id")
        ).alias("refers_to"),
    )


ARCHIVE_ROUND_TRIP_SQL = """
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
               (('0x' || substr(sha1(payload), n // 8 * 10 + 1, 10))::BIGINT >> (35 - n % 8 * 5)) % 32 + 1
           ] FOR n IN range(32)
       ], '') AS payload_digest,
       if(page_id = original, 'response', 'revisit') AS record_type, nullif(original, page_id) AS refers_to
FROM (
    SELECT page_id, coalesce(html, '') AS payload, min(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
)
"""
