"""Detect license text by n-gram matching and diagonal voting.

Each word trigram in a text is joined by hash to its occurrences in the templates. Each match votes
for a diagonal: its position in the text minus its offset in the template. An exact copy puts all its
votes on one diagonal, and each inserted or deleted word shifts later votes to an adjacent one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstar.llm.documents import (
    DOCUMENT_KEY,
    join_results,
    select_keyed_text,
    sanitised_text,
)
from wardstar.llm.license_templates import TEMPLATES, Template
from wardstar.llm.words import ascii_lower
from wardstar.operators.frames import with_pushdown_barrier, create_literal_df

GRAM_WORDS = 3
MAX_BROADCAST_CHARACTERS = 2_000_000

# A word is a sequence of ASCII letters, ASCII digits or non-ASCII characters.
_WORD = r"[a-z0-9A-Z\x{80}-\x{10FFFF}]++"
_TEMPLATE_SCHEMA = (
    "template_no int, label string, text string, min_score double, base boolean"
)
_TEMPLATE = ("template_no", "label", "min_score", "base", "length")


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, max_shift: int = 8
) -> DataFrame:
    """Add ``n_words`` and the ``licenses`` found in each full text, sorted by position.

    Each match has a word range from ``start`` to ``end`` (exclusive), its template's ``label`` and
    ``base``, and a ``score``: the fraction of words that match in order. Edits may shift parts of a
    template by up to ``max_shift`` words. Exact matches are always reported; a fuzzy match is dropped
    if a higher-scoring match covers most of it. Matching ignores punctuation and ASCII case.

    A null or empty text has no words or licenses. Templates shorter than three words never match.
    """
    spans_df = _verify_alignments(
        _merge_neighbours(_count_diagonal_votes(docs, templates), max_shift)
    )
    span = F.struct("start", "end", "label", "score", "base")
    matches_df = (
        spans_df.groupBy(*DOCUMENT_KEY)
        .agg(F.sort_array(F.collect_set(span)).alias("spans"))
        .withColumn("spans", _keep_best_matches(F.col("spans")))
    )
    with_counts_df = docs.withColumn(
        "n_words", F.regexp_count(sanitised_text(), F.lit(_WORD)).cast("long")
    )
    return join_results(
        with_counts_df,
        matches_df,
        lambda result: {"licenses": F.coalesce(result.spans, F.array())},
    )


def _extract_ngrams(texts_df: DataFrame) -> DataFrame:
    """Explode ``text`` into one row per ``gram``, with its position, hash and the text's word count."""
    ngram_count = F.greatest(F.col("length") - GRAM_WORDS + 1, F.lit(0))
    shifted_words = (
        F.slice("words", offset + 1, ngram_count) for offset in range(GRAM_WORDS)
    )
    return (
        texts_df.withColumn(
            "words", F.regexp_extract_all(ascii_lower(F.col("text")), F.lit(_WORD), 0)
        )
        .withColumn("length", F.size("words"))
        .select(
            "*", F.posexplode(F.arrays_zip(*shifted_words)).alias("position", "gram")
        )
        .withColumn("hash", F.xxhash64("gram"))
        .drop("text", "words")
    )


def _count_diagonal_votes(docs: DataFrame, templates: Sequence[Template]) -> DataFrame:
    """Collect the ``votes`` per document, template and ``diagonal``, with at most one per word."""
    rows = [(index, *template) for index, template in enumerate(templates)]
    template_ngrams_df = _extract_ngrams(
        create_literal_df(docs.sparkSession, rows, _TEMPLATE_SCHEMA)
    ).withColumnsRenamed({"position": "offset", "gram": "wording"})
    if sum(len(template.text) for template in templates) <= MAX_BROADCAST_CHARACTERS:
        template_ngrams_df = F.broadcast(template_ngrams_df)
    vote = F.struct(
        "offset", "position", (F.col("gram") == F.col("wording")).alias("genuine")
    )
    return (
        _extract_ngrams(select_keyed_text(docs))
        .drop("length")
        .join(template_ngrams_df, "hash")
        .groupBy(
            *DOCUMENT_KEY,
            *_TEMPLATE,
            (F.col("position") - F.col("offset")).alias("diagonal"),
        )
        .agg(F.collect_set(vote).alias("votes"))
    )


def _merge_neighbours(diagonals_df: DataFrame, max_shift: int) -> DataFrame:
    """Keep fully matched diagonals, and merge neighbouring votes into each other local maximum."""
    neighbour_window = (
        Window.partitionBy(*DOCUMENT_KEY, "template_no")
        .orderBy("diagonal")
        .rangeBetween(-max_shift, max_shift)
    )
    rank_key = F.struct(
        F.size("votes").alias("votes"), (-F.col("diagonal")).alias("earliness")
    )
    is_full_match = F.size("votes") == F.col("length") - GRAM_WORDS + 1
    merged_votes = F.flatten(F.collect_list("votes").over(neighbour_window))
    return diagonals_df.select(
        *DOCUMENT_KEY,
        *_TEMPLATE,
        (is_full_match | (rank_key == F.max(rank_key).over(neighbour_window))).alias(
            "is_peak"
        ),
        F.when(is_full_match, F.col("votes")).otherwise(merged_votes).alias("band"),
    ).filter("is_peak")


def _verify_alignments(bands_df: DataFrame) -> DataFrame:
    """Align each band's words with the template and keep spans that score at least ``min_score``.

    Votes caused by hash collisions are ignored. A valid vote contributes only the words that extend
    the alignment in both the text and the template.
    """

    def make_alignment(
        start: Column, end: Column, template_end: Column, matched_words: Column
    ) -> Column:
        fields = {
            "start": start,
            "end": end,
            "template_end": template_end,
            "agreeing": matched_words,
        }
        return F.struct(
            *(value.cast("int").alias(name) for name, value in fields.items())
        )

    def extend_alignment(acc: Column, vote: Column) -> Column:
        end = vote.position + GRAM_WORDS
        template_end = vote.offset + GRAM_WORDS
        added_words = F.least(
            F.lit(GRAM_WORDS), end - acc.end, template_end - acc.template_end
        )
        start = F.coalesce(acc.start, vote.position)
        extended = make_alignment(start, end, template_end, acc.agreeing + added_words)
        return F.when(vote.genuine & (added_words > 0), extended).otherwise(acc)

    empty_alignment = make_alignment(F.lit(None), F.lit(0), F.lit(0), F.lit(0))
    span = F.col("span")
    score = span.agreeing / F.greatest("length", span.end - span.start)
    return (
        with_pushdown_barrier(
            bands_df,
            span=F.aggregate(F.sort_array("band"), empty_alignment, extend_alignment),
        )
        .filter(score >= F.col("min_score"))
        .select(
            *DOCUMENT_KEY,
            "label",
            "base",
            "span.start",
            "span.end",
            score.alias("score"),
        )
    )


def _keep_best_matches(spans: Column) -> Column:
    """Drop fuzzy matches mostly covered by a better one, as related licenses have similar notices."""

    def supersedes(other: Column, span: Column) -> Column:
        overlap = F.least(other.end, span.end) - F.greatest(other.start, span.start)
        return (other.score > span.score) & (2 * overlap > span.end - span.start)

    return F.filter(
        spans,
        lambda span: (span.score == 1)
        | ~F.exists(spans, lambda other: supersedes(other, span)),
    )
