"""Frequent itemset mining for co-occurring diagnosis codes: pairs and sets of any size.

A stay's distinct codes form its *basket*. As in Apriori, itemsets grow one code at a time, using
only itemsets and codes already known to be frequent. The widest baskets are the most expensive and
are excluded from candidate generation. This is safe because an itemset found in ``min_count`` stays
still occurs after excluding any ``min_count - 1`` of them. Excluded baskets are only checked for
candidates generated from the others. All support counts are exact.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.operators.frames import union_frames
from wardstar.operators.skew import join_lookup
from wardstar.sources.scratch import stage

MIN_STAYS = 5
MIN_SHARE = Fraction(1, 1000)

# Baskets with more codes than this can skip candidate generation. They are tracked in a bitmask,
# so their number is capped by the bits in a long.
WIDE_BASKET = 64
_MARK_BITS = 64


def find_frequent_code_pairs(
    diagnoses: DataFrame, min_count: int = MIN_STAYS
) -> DataFrame:
    """Return code pairs that co-occur in at least ``min_count`` stays, with their lift."""
    baskets = _build_baskets(diagnoses, min_count)
    support_product = F.col("prefix_stays").cast("double") * F.col("code_stays")
    return next(_mine_frequent_itemsets(baskets, min_count)).select(
        F.col("codes")[0].alias("code_a"),
        F.col("codes")[1].alias("code_b"),
        F.col("stays").alias("pair_count"),
        F.col("prefix_stays").alias("count_a"),
        F.col("code_stays").alias("count_b"),
        (F.col("stays") * float(baskets.count()) / support_product).alias("lift"),
    )


def find_frequent_code_sets(
    diagnoses: DataFrame, min_count: int = MIN_STAYS, min_support: Fraction = MIN_SHARE
) -> DataFrame:
    """Return all frequent itemsets of two or more codes.

    An itemset must occur in at least ``min_count`` stays and in at least a ``min_support`` fraction
    of the stays in ``diagnoses``.
    """
    stay_count = diagnoses.select("encounter_id").distinct().count()
    min_count = max(min_count, math.ceil(min_support * stay_count))
    itemsets_by_size = []
    for itemsets in _mine_frequent_itemsets(
        _build_baskets(diagnoses, min_count), min_count
    ):
        itemsets_by_size.append(itemsets)
        if itemsets.isEmpty():
            break
    return union_frames(itemsets_by_size).select(
        F.array_join("codes", "|").alias("code_set"),
        F.size("codes").alias("set_size"),
        F.col("stays").alias("encounter_count"),
    )


def _build_baskets(diagnoses: DataFrame, min_count: int) -> DataFrame:
    """Build each stay's sorted ``basket``, pruning codes with fewer than ``min_count`` rows."""
    candidate_codes = stage(
        diagnoses.groupBy("icd10_code").count().filter(F.col("count") >= min_count)
    )
    basket = F.sort_array(
        F.collect_set(F.when(F.isnotnull("count"), F.col("icd10_code")))
    )
    return stage(
        join_lookup(diagnoses, candidate_codes, "icd10_code", how="left")
        .groupBy("encounter_id")
        .agg(basket.alias("basket"))
    )


def _mine_frequent_itemsets(baskets: DataFrame, min_count: int) -> Iterator[DataFrame]:
    """Yield one DataFrame of frequent itemsets per size, starting with pairs.

    Each row has the itemset's ``codes``, its support count (``stays``), the support counts of its
    prefix and last code, and a bitmask (``marks``) of the wide baskets that contain it.
    """
    baskets = baskets.withColumn("mark", _wide_basket_bitmask(baskets, min_count - 1))
    frequent_codes = stage(
        baskets.select("mark", F.explode("basket").alias("code"))
        .groupBy("code")
        .agg(F.count("*").alias("code_stays"), F.bit_or("mark").alias("code_marks"))
        .filter(F.col("code_stays") >= min_count)
    )
    prefixes = frequent_codes.select(F.array("code"), "code_stays", "code_marks")
    occurrences = _extend_prefixes(
        baskets.filter(F.col("mark") == 0), F.array(), F.col("basket")
    )
    wide_basket_mask = F.col("prefix_marks").bitwiseAND(F.col("code_marks"))
    for prefix_size in count(1):
        prefixes = prefixes.toDF("prefix", "prefix_stays", "prefix_marks")
        projected_baskets = (
            occurrences.filter(F.col("index") + 1 < F.size("rest"))
            .select(
                F.concat("prefix", F.array("code")).alias("prefix"),
                F.slice("rest", F.col("index") + 2, F.size("rest")).alias("rest"),
            )
            .join(prefixes, "prefix", "left_semi")
        )
        # Materialise the pruned rows for reuse at the next level. Single-code prefixes are cheap
        # to recompute from the baskets.
        projected_baskets = (
            stage(projected_baskets) if prefix_size > 1 else projected_baskets
        )
        occurrences = _extend_prefixes(
            projected_baskets, F.col("prefix"), F.col("rest")
        )
        itemsets = stage(
            occurrences.groupBy("prefix", "code")
            .count()
            .join(prefixes, "prefix")
            .join(frequent_codes, "code")
            .select(
                F.concat("prefix", F.array("code")).alias("codes"),
                (F.col("count") + F.bit_count(wide_basket_mask)).alias("stays"),
                wide_basket_mask.alias("marks"),
                "prefix_stays",
                "code_stays",
            )
            .filter(F.col("stays") >= min_count)
        )
        yield itemsets
        prefixes = itemsets.select("codes", "stays", "marks")


def _extend_prefixes(rows: DataFrame, prefix: Column, suffix: Column) -> DataFrame:
    """Explode ``suffix`` to pair each ``prefix`` with every remaining ``code`` and its ``index``."""
    return rows.select(prefix.alias("prefix"), suffix.alias("rest")).select(
        "*", F.posexplode("rest").alias("index", "code")
    )


def _wide_basket_bitmask(baskets: DataFrame, max_baskets: int) -> Column:
    """Assign a unique bit to each of the largest baskets above ``WIDE_BASKET``, and 0 to the rest.

    At most ``min(max_baskets, _MARK_BITS)`` baskets are assigned a bit.
    """
    basket_size = F.size("basket")
    wide_baskets = (
        baskets.filter(basket_size > WIDE_BASKET)
        .orderBy(basket_size.desc())
        .select("encounter_id")
    )
    encounter_ids = [
        row.encounter_id for row in wide_baskets.head(min(max_baskets, _MARK_BITS))
    ]
    position = F.array_position(
        F.lit(encounter_ids).cast("array<string>"), F.col("encounter_id")
    ).cast("int")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), position - 1)
    return F.when(position > 0, bit).otherwise(0)
