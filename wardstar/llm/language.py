"""Compression-based language identification.

Each language is modelled by a text sample, used as a zstandard raw-content dictionary. A text is
assigned the language whose dictionary gives the smallest compressed size.
"""

from collections import defaultdict
from collections.abc import Iterable, Mapping
from string import digits, punctuation

import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstar.llm.batches import map_values
from wardstar.llm.documents import sanitised_text, with_derived_columns

UNDETERMINED = "und"

# In a long text, earlier content becomes a better predictor than any dictionary. Texts are therefore
# compressed in independent blocks, and the compressed sizes are summed.
_BLOCK_BYTES = 4096
_IGNORED_BYTES = (digits + punctuation).encode()

# Without compressible padding, very short texts would be stored uncompressed for every language.
_PADDING = bytes(64)

# If the two smallest sizes are this close, the text is recompressed at a higher, slower level.
_NEAR_TIE_BYTES = 8
_FAST_LEVEL, _THOROUGH_LEVEL = 3, 14


def learn_dictionaries(
    labelled_df: DataFrame,
    sample_documents: int = 400,
    excerpt_length: int = 400,
    max_languages: int = 256,
) -> dict[str, bytes]:
    """Build a compression dictionary for each ``lang``, most frequent language first.

    Only rows with a language label and at least one letter are used. Each dictionary holds an
    excerpt of up to ``excerpt_length`` characters from each of up to ``sample_documents`` documents,
    both sampled by hash. Exceeding ``max_languages`` raises ``ValueError``, so these three
    parameters bound the model size regardless of corpus size.
    """
    valid_df = labelled_df.filter(F.col("lang").isNotNull() & _has_letter()).select(
        "lang",
        sanitised_text().alias("text"),
        F.xxhash64("doc_id", "text").alias("draw"),
    )
    lang_counts = (
        valid_df.groupBy("lang")
        .agg(F.approx_count_distinct("draw"))
        .head(max_languages + 1)
    )
    if len(lang_counts) > max_languages:
        raise ValueError(f"There are more than {max_languages} languages")
    if not lang_counts:
        return {}

    # Downsample first, so only about twice the sample size is ranked however common a language is.
    sampling_rates = F.create_map(
        *(
            F.lit(value)
            for lang, count in lang_counts
            for value in (lang, 2 * sample_documents / count)
        )
    )
    hash_fraction = F.pmod("draw", F.lit(2**52)) / 2**52
    start = (
        F.pmod("draw", F.greatest(F.length("text") - excerpt_length, F.lit(1))).cast(
            "int"
        )
        + 1
    )
    sample_df = (
        valid_df.filter(hash_fraction < sampling_rates[F.col("lang")])
        .select(
            "lang", "draw", F.substring("text", start, excerpt_length).alias("excerpt")
        )
        .withColumn(
            "place", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .filter(F.col("place") <= sample_documents)
    )
    excerpts = defaultdict(set)
    for row in sample_df.collect():
        excerpts[row.lang].add(_normalise(row.excerpt))
    langs_by_frequency = (
        lang for lang, _ in sorted(lang_counts, key=lambda row: (-row[1], row[0]))
    )
    return {lang: b" ".join(sorted(excerpts[lang])) for lang in langs_by_frequency}


def identify_language(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.02
) -> DataFrame:
    """Add language prediction columns, based only on each document's full text.

    - ``lang_nearest``: the language that compresses it best; ties go to the first dictionary.
    - ``lang_margin``: the fraction of bytes (0 to 1) saved over the second best, or 1 if there is none.
    - ``lang_accepted``: the nearest language, or ``und`` if the margin is below ``min_margin``.

    The result is ``und`` with margin 0 if the text has no letters or ``dictionaries`` is empty.
    """
    broadcast_compressors = docs.sparkSession.sparkContext.broadcast(
        _Compressors(dictionaries.values())
    )

    def derive_language_columns(ranking: Column) -> dict[str, Column]:
        best = F.get(ranking, 0)
        second_best = F.get(ranking, 1)
        has_prediction = best.isNotNull() & _has_letter()
        margin = F.coalesce(
            1 - F.try_divide(best["size"], second_best["size"]), F.lit(1.0)
        )
        is_confident = has_prediction & (margin >= min_margin)
        return {
            "lang_nearest": F.when(has_prediction, best.lang).otherwise(UNDETERMINED),
            "lang_margin": F.when(has_prediction, margin).otherwise(0.0),
            "lang_accepted": F.when(is_confident, best.lang).otherwise(UNDETERMINED),
        }

    languages = F.lit(list(dictionaries)).cast("array<string>")
    candidates = F.transform(
        map_values(
            lambda text: broadcast_compressors.value.sizes(text),
            "array<long>",
            sanitised_text(),
        ),
        lambda size, index: F.struct(
            size.alias("size"), index.alias("no"), languages[index].alias("lang")
        ),
    )
    return with_derived_columns(docs, F.sort_array(candidates), derive_language_columns)


class _Compressors:
    """Computes a text's compressed size with each dictionary. Compressors are cached per worker."""

    def __init__(self, dictionaries: Iterable[bytes]):
        self._contents = list(dictionaries)
        self._by_level = {}

    def sizes(self, text: str) -> list[int]:
        content = b" %b " % _normalise(text)
        starts = range(0, len(content), _BLOCK_BYTES)
        blocks = [content[start : start + _BLOCK_BYTES] + _PADDING for start in starts]
        sizes = self._measure(blocks, _FAST_LEVEL)
        is_near_tie = sum(size - min(sizes) < _NEAR_TIE_BYTES for size in sizes) > 1
        return self._measure(blocks, _THOROUGH_LEVEL) if is_near_tie else sizes

    def _measure(self, blocks: list[bytes], level: int) -> list[int]:
        if level not in self._by_level:
            self._by_level[level] = [
                zstandard.ZstdCompressor(
                    level,
                    zstandard.ZstdCompressionDict(
                        content, zstandard.DICT_TYPE_RAWCONTENT
                    ),
                )
                for content in self._contents
            ]
        return [
            sum(map(len, map(compressor.compress, blocks)))
            for compressor in self._by_level[level]
        ]


def _has_letter() -> Column:
    return sanitised_text().rlike(r"\p{L}")


def _normalise(text: str) -> bytes:
    return text.lower().encode().translate(None, _IGNORED_BYTES).replace(b"\n", b" ")
