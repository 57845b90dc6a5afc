"""Queries that run each corpus operator with its defaults on a data directory's full ``documents`` table.

Long outputs are reported as SHA-256 digests, so that two runs are cheap to compare.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.llm import personal_data, secret_scan
from wardstar.llm.decontamination import mark_contamination
from wardstar.llm.documents import read_benchmark, read_documents
from wardstar.llm.language import identify_language, learn_dictionaries
from wardstar.llm.licenses import scan_licenses
from wardstar.llm.line_dedup import deduplicated_text, mark_repeated_lines
from wardstar.llm.near_duplicates import jaccard_join
from wardstar.llm.pieces import PieceModel, encode_and_decode
from wardstar.llm.quality import assess_quality
from wardstar.llm.repeats import remove_repeated_passages


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a quarter of the documents ``held_out`` from training.

    ``lang_pred`` is the nearest language and ``score`` is its margin. ``lang_accepted`` is ``und``
    when the margin is too small. Rows with a null id are neither held out nor used for training.
    """
    docs = read_documents(spark, data_dir)
    fold = F.crc32(F.col("doc_id").cast("string")) % 4
    return identify_language(docs, learn_dictionaries(docs.filter(fold != 2))).select(
        "doc_id",
        fold.eqNullSafe(2).alias("held_out"),
        F.col("lang_nearest").alias("lang_pred"),
        F.col("lang_margin").alias("score"),
        "lang_accepted",
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's base secret counts and digest, and all ``spans`` sorted by start."""
    scanned = secret_scan.scan_secrets(read_documents(spark, data_dir))
    report_columns = _span_report(
        "secrets", secret_scan.KINDS, secret_scan.BASE_KINDS, ("start", "kind")
    )
    return scanned.select("doc_id", *report_columns)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics, how much text was removed, and whether it is ``kept``."""
    return assess_quality(read_documents(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "lost_share"),
        F.size("line_faults").cast("long").alias("n_removed_lines"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ``benchmark`` contamination per document, with item count, coverage and locations."""
    marked = mark_contamination(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )
    top_leak = F.get("leaks", 0)
    return marked.select(
        "doc_id",
        "contaminated",
        F.size("leaks").cast("long").alias("n_items"),
        F.coalesce(top_leak.coverage, F.lit(0.0)).alias("coverage"),
        "leaks",
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's token count and digests of its token ids and decoded text."""
    decoded = encode_and_decode(read_documents(spark, data_dir), PieceModel())
    return decoded.select("doc_id", *token_report())


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's duplicate passages of 50+ words and its text with later copies removed."""
    return remove_repeated_passages(read_documents(spark, data_dir)).select(
        "doc_id",
        (F.size("repeated_spans") > 0).alias("has_repeats"),
        _count_span_words("repeated_spans").alias("n_repeated_words"),
        _count_span_words("removed_spans").alias("n_removed_words"),
        *("repeated_spans", "removed_spans", "deduplicated_text"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's count of dropped duplicate lines, and a digest and bitmap of kept lines."""
    return mark_repeated_lines(read_documents(spark, data_dir)).select(
        *("doc_id", "n_lines", "n_dropped"),
        F.sha2(deduplicated_text(), 256).alias("kept_sha256"),
        "keep_bitmap",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's cluster of exact and near duplicates, and its count of similar documents."""
    return jaccard_join(read_documents(spark, data_dir)).select(
        "doc_id", "class_id", "n_links"
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's base PII counts and digest, and all ``spans`` sorted by kind."""
    scanned = personal_data.scan_personal_data(read_documents(spark, data_dir))
    kinds = (personal_data.KINDS, personal_data.BASE_KINDS)
    return scanned.select(
        "doc_id", *_span_report("personal_data", *kinds, ("kind", "start"))
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's key license phrase positions, all ``labels`` and highest ``score``."""

    def format_labels(spans: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(spans.label)), ",")

    license_spans = F.col("licenses")
    base_spans = F.filter(license_spans, lambda span: span.base)
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(base_spans).cast("long").alias("n_base"),
        F.array_min(base_spans.start).cast("long").alias("first_word"),
        F.array_max(base_spans.start).cast("long").alias("last_word"),
        format_labels(base_spans).alias("base_labels"),
        format_labels(license_spans).alias("labels"),
        F.coalesce(F.array_max(license_spans.score), F.lit(0.0)).alias("score"),
    )


def token_report() -> list[Column]:
    """Return columns for the count and digest of ``token_ids`` and the digest of ``decoded_text``."""
    decimal_ids = F.concat_ws(",", F.col("token_ids").cast("array<string>"))
    return [
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(decimal_ids, 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    ]


def _span_report(
    spans_col: str,
    kinds: Sequence[str],
    base_kinds: Sequence[str],
    sort_keys: Sequence[str],
) -> list[Column]:
    """Return base span counts and digest, and all spans as ``kind:start:end`` ordered by ``sort_keys``."""

    def to_sortable_struct(span: Column) -> Column:
        key_columns = {
            "start": span.start,
            "kind": F.array_position(F.lit(list(kinds)), span.kind),
        }
        label = F.concat_ws(":", span.kind, span.start, span.end)
        return F.struct(
            *(key_columns[key].alias(key) for key in sort_keys), label.alias("label")
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.sort_array(F.transform(spans, to_sortable_struct)).label, ","
        )

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter(base_spans, lambda span: span.kind == kind)
        return F.size(matching_spans).cast("long").alias(f"n_{kind}")

    base_spans = F.filter(spans_col, lambda span: span.base)
    digest = F.sha2(format_spans(base_spans), 256).alias("base_sha256")
    return [
        *map(count_spans, base_kinds),
        digest,
        format_spans(F.col(spans_col)).alias("spans"),
    ]


def _count_span_words(spans_col: str) -> Column:
    return F.aggregate(
        spans_col, F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
