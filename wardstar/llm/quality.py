"""Quality filtering: remove non-prose lines, then reject documents with too much text removed."""

from collections.abc import Callable, Mapping
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.llm.batches import map_slices, make_struct_array
from wardstar.llm.documents import sanitised_text, with_derived_columns
from wardstar.llm.words import covered, window_coverage_mask, hash_words

LineRule = Callable[[Column], Column]

REPEAT_WINDOW = 8

# Common navigation labels and boilerplate phrases on web pages.
_NAVIGATION_LABELS = (
    "back to top",
    "click here",
    "continue reading",
    "home",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
)
_BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "javascript is disabled",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)

_UP_TO_LAST_SENTENCE_END = r"""(?s)^.*(?:[.!?:…؟।]["'”’»)\]]*+(?:\s++|$)|[。！？])"""


def is_unpunctuated(line: Column) -> Column:
    """Flag lines where complete sentences make up less than half of the characters."""
    return 2 * F.length(F.regexp_extract(line, _UP_TO_LAST_SENTENCE_END, 0)) < F.length(
        line
    )


def is_noisy(line: Column) -> Column:
    """Flag lines with at least four symbols or exclamation marks making up over 10% of the line."""
    n_symbols = F.regexp_count(line, F.lit(r"[#*$%&<>{}~^!]"))
    return n_symbols > F.greatest(F.lit(3), F.length(line) / 10)


def is_shouted(line: Column) -> Column:
    """Flag all-caps lines: at least 20 uppercase letters and no lowercase or caseless letters."""
    return ~line.rlike(r"[\p{Ll}\p{Lo}]") & (
        F.regexp_count(line, F.lit(r"\p{Lu}")) >= 20
    )


def is_navigation(line: Column) -> Column:
    """Flag lines that are menus or breadcrumbs with short entries, or navigation link labels."""
    n_separators = F.regexp_count(line, F.lit(r"[|•·›>](?<=\s.)"))
    is_menu = n_separators > F.greatest(F.lit(1), F.length(line) / 40)
    label_pattern = rf"(?i)^\W*+(?:{'|'.join(_NAVIGATION_LABELS)})\W*+$"
    return is_menu | ((F.octet_length(line) <= 40) & line.rlike(label_pattern))


def is_boilerplate(line: Column) -> Column:
    """Flag short legal or technical notices, but not longer paragraphs with the same phrases."""

    def has_phrase(lowercase_line: Column) -> Column:
        return reduce(or_, map(lowercase_line.contains, _BOILERPLATE_PHRASES))

    return (F.octet_length(line) <= 200) & F.exists(F.array(F.lower(line)), has_phrase)


LINE_RULES: Mapping[str, LineRule] = {
    "navigation": is_navigation,
    "boilerplate": is_boilerplate,
    "noisy": is_noisy,
    "shouted": is_shouted,
    "unpunctuated": is_unpunctuated,
}


def assess_quality(
    docs: DataFrame,
    rules: Mapping[str, LineRule] = LINE_RULES,
    max_lost_share: float = 0.3,
    min_words: int = 20,
    max_repeat_percent: int = 30,
) -> DataFrame:
    """Clean each full text line by line, and add quality metrics and a pass/fail flag.

    - ``clean_text``: the text without lines that violate any of ``rules``. Blank lines are kept.
    - ``line_faults``: the first rule violated by each removed line.
    - ``lost_share``: the fraction of characters removed.
    - ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` (words in
      a repeated 8-gram) are computed before cleaning.
    - ``base_failed``: fewer than ``min_words`` words, or over ``max_repeat_percent`` repeated words.
    - ``kept``: ``base_failed`` is false and ``lost_share`` is at most ``max_lost_share``.

    Null or empty text has zero counts and an empty ``clean_text``, and fails the minimum word
    count. Rows are evaluated independently.
    """
    text = sanitised_text()
    lines = F.split(text, "\n")

    def evaluate_line(line: Column) -> Column:
        violation = F.when(~line.rlike(r"\S"), F.lit(None).cast("string"))
        for name, is_violated in rules.items():
            violation = violation.when(is_violated(line), name)
        return F.struct(line.alias("line"), violation.alias("fault"))

    def build_quality_columns(metrics: Column) -> dict[str, Column]:
        n_words = metrics.words.total
        n_repeated = metrics.words.repeated
        valid_lines = F.filter(metrics.lines, lambda result: result.fault.isNull())
        clean_text = F.array_join(valid_lines.line, "\n")
        removed_fraction = (F.length(text) - F.length(clean_text)) / F.greatest(
            F.length(text), F.lit(1)
        )
        base_failed = (n_words < min_words) | (
            100 * n_repeated > max_repeat_percent * n_words
        )
        non_blank_lines = F.filter(metrics.lines.line, lambda line: line.rlike(r"\S"))
        return {
            "n_words": n_words,
            "word_chars": F.length(F.regexp_replace(text, r"\s", "")).cast("long"),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long"),
            "n_dup_lines": (
                F.size(non_blank_lines) - F.size(F.array_distinct(non_blank_lines))
            ).cast("long"),
            "n_repeat_words": n_repeated,
            "base_failed": base_failed,
            "kept": ~base_failed & (removed_fraction <= max_lost_share),
            "lost_share": removed_fraction,
            "line_faults": F.array_compact(metrics.lines.fault),
            "clean_text": clean_text,
        }

    word_counts = map_slices(_count_words, "struct<total: long, repeated: long>", text)
    metrics_struct = F.struct(
        word_counts.alias("words"), F.transform(lines, evaluate_line).alias("lines")
    )
    return with_derived_columns(docs, metrics_struct, build_quality_columns)


def _count_words(texts: pa.Array) -> pa.Array:
    """Count each text's total words and the words covered by an n-gram repeated within that text."""
    words = hash_words(texts)
    starts = np.flatnonzero(words.fits(REPEAT_WINDOW))
    # Add the text index so identical n-grams in different texts get different hashes.
    ngram_hashes = (
        window_coverage_mask(words, REPEAT_WINDOW) + words.texts().astype(np.uint64)
    )[starts]
    codes = pa.array(ngram_hashes).dictionary_encode().indices.to_numpy()
    is_repeat_start = np.zeros(len(words.values), bool)
    is_repeat_start[starts] = np.bincount(codes)[codes] > 1
    repeated_words = words.select(covered(is_repeat_start, REPEAT_WINDOW))
    return make_struct_array(total=words.sizes, repeated=repeated_words.sizes)
