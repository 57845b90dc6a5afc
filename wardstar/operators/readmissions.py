"""Operators that match a patient's discharges to later admissions.

A window partitioned by patient would put all stays of a placeholder id, such as the one for
unidentified patients, into one task. To avoid this skew, stays are aggregated to one row per patient
and day before the shuffle. Windows run over those daily rows, at most a few thousand per patient,
and the result is joined back to the stays. The two flag rules, which nearly every job needs,
pre-aggregate only for hot patient keys and use a single window for all others.

The operators expect every encounter that may count as a readmission, so filter their output rather
than their input unless the filter is meant to restrict the matching.
"""

from functools import partial
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wardstar.functions.dates import READMISSION_DAYS, in_window
from wardstar.operators.skew import Transform, route_hot_keys

ReadmissionRule = Literal["next", "any"]

READMISSION_FLAG = "readmission_30d_flag"

# For each rule, the output column holding the admit date that determined the flag.
RETURN_DATE_COLUMNS = {"next": "next_admit_date", "any": "first_return_date"}


def flag_readmissions(
    encounters: DataFrame, rule: ReadmissionRule = "next", days: int = READMISSION_DAYS
) -> DataFrame:
    """Add ``readmission_30d_flag`` (1 if readmitted within ``days``) and the date it is based on.

    With 'next', only the following encounter by admit date and id counts, so a same-day transfer or
    an overlapping stay masks a later readmission. Its date is added as ``next_admit_date``.

    With 'any', every admission 1 to ``days`` days after discharge counts, even the stay's own if
    its dates are reversed. The earliest is added as ``first_return_date``. Open stays always get 0.
    """
    flag_by_window, flag_by_day = _get_flag_strategies(rule, days)
    return route_hot_keys(
        "patient_id", encounters, ordinary=flag_by_window, hot=flag_by_day
    )


def flag_and_join_patients(
    encounters: DataFrame, patients: DataFrame, rule: ReadmissionRule
) -> DataFrame:
    """Apply :func:`flag_readmissions` and inner join to ``patients``, sharing one shuffle.

    Patient rows with hot keys, at most ``skew.MAX_HOT_KEYS``, are broadcast instead.
    """
    flag_by_window, flag_by_day = _get_flag_strategies(rule, READMISSION_DAYS)
    return route_hot_keys(
        "patient_id",
        encounters,
        patients,
        ordinary=lambda stays, patients_df: flag_by_window(stays).join(
            patients_df, "patient_id"
        ),
        hot=lambda stays, patients_df: flag_by_day(stays).join(
            F.broadcast(patients_df), "patient_id"
        ),
    )


def with_return_dates(encounters: DataFrame, days: int = READMISSION_DAYS) -> DataFrame:
    """Add both ``RETURN_DATE_COLUMNS``, detecting and routing hot keys once for the two rules."""
    return route_hot_keys(
        "patient_id",
        encounters,
        ordinary=lambda stays: _next_admission_by_window(
            _first_return_by_window(stays, days)
        ),
        hot=lambda stays: _first_return_by_day(
            _next_admission_by_day(stays), days, among=stays
        ),
    )


def flag_returns(encounters: DataFrame, days: int = READMISSION_DAYS) -> DataFrame:
    """Flag the readmission stay instead of the index stay.

    Adds ``return_flag``, and the ``index_encounter_id`` and ``days_since_discharge`` of the latest
    discharge in the ``days`` before the admission. Ties are broken by the highest encounter id.
    """
    return _with_last_discharge_day(encounters, days).select(
        *encounters.columns,
        F.isnotnull("_day").cast("int").alias("return_flag"),
        F.col("_encounter_id").alias("index_encounter_id"),
        F.datediff("admit_date", "_day").alias("days_since_discharge"),
    )


def with_prior_discharge(
    encounters: DataFrame, days: int = READMISSION_DAYS
) -> DataFrame:
    """Add ``prior_discharge_date``: the latest discharge of *another* stay in the prior ``days``."""
    is_only_own_discharge = (F.col("_day") == F.col("discharge_date")) & (
        F.col("_discharges") == 1
    )
    prior_date = F.when(is_only_own_discharge, F.col("_day_before")).otherwise(
        F.col("_day")
    )
    return _with_last_discharge_day(encounters, days).select(
        *encounters.columns,
        F.when(in_window(prior_date, "admit_date", days), prior_date).alias(
            "prior_discharge_date"
        ),
    )


def with_patient_history(encounters: DataFrame, days: int = 365) -> DataFrame:
    """Add the patient's history as of admission, from stays discharged in the prior ``days``.

    ``recent_stays`` counts those stays and ``days_at_home`` is the time since the last discharge,
    or null if there is none. Stays with reversed dates are excluded, since they were not yet known
    on their discharge date.
    """
    valid_discharge = F.when(
        F.col("discharge_date") >= F.col("admit_date"), F.col("discharge_date")
    )
    lookback_window = (
        Window.partitionBy("patient_id")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-days, -1)
    )
    last_discharge = F.max(F.when(F.col("discharges") > 0, F.col("day"))).over(
        lookback_window
    )
    history = (
        _aggregate_patient_days(
            encounters.withColumn("discharge_date", valid_discharge)
        )
        .select(
            "*",
            F.sum("discharges").over(lookback_window).alias("recent_stays"),
            F.datediff("day", last_discharge).alias("days_at_home"),
        )
        .filter(F.col("admitted") & (F.col("recent_stays") > 0))
        .select(
            "patient_id",
            F.col("day").alias("admit_date"),
            "recent_stays",
            "days_at_home",
        )
    )
    return encounters.join(history, ["patient_id", "admit_date"], "left").select(
        *encounters.columns,
        F.zeroifnull("recent_stays").alias("recent_stays"),
        "days_at_home",
    )


def _get_flag_strategies(rule: ReadmissionRule, days: int) -> list[Transform]:
    """Return the rule's two equivalent flag transforms: single window, then daily aggregation."""
    if rule == "next":
        strategies = [_next_admission_by_window, _next_admission_by_day]
    elif rule == "any":
        strategies = [
            partial(func, days=days)
            for func in (_first_return_by_window, _first_return_by_day)
        ]
    else:
        raise ValueError(f"Unknown readmission rule {rule!r}; use 'next' or 'any'")

    def add_flag(strategy: Transform, stays: DataFrame) -> DataFrame:
        is_readmitted = in_window("discharge_date", RETURN_DATE_COLUMNS[rule], days)
        return strategy(stays).withColumn(READMISSION_FLAG, is_readmitted.cast("int"))

    return [partial(add_flag, strategy) for strategy in strategies]


def _next_admission_by_window(encounters: DataFrame) -> DataFrame:
    admission_window = Window.partitionBy("patient_id").orderBy(
        "admit_date", "encounter_id"
    )
    return encounters.withColumn(
        "next_admit_date", F.lead("admit_date").over(admission_window)
    )


def _next_admission_by_day(encounters: DataFrame) -> DataFrame:
    day_window = Window.partitionBy("patient_id").orderBy("admit_date")
    last_encounter_per_day = (
        encounters.groupBy("patient_id", "admit_date")
        .agg(F.max("encounter_id").alias("encounter_id"))
        .select(
            "encounter_id",
            F.lit(True).alias("_last_of_day"),
            F.lead("admit_date").over(day_window).alias("_next_day"),
        )
    )
    # Every encounter except the last of its day is followed by one on the same day.
    next_admit = F.when(F.col("_last_of_day"), F.col("_next_day")).otherwise(
        F.col("admit_date")
    )
    return encounters.join(last_encounter_per_day, "encounter_id", "left").select(
        *encounters.columns, next_admit.alias("next_admit_date")
    )


def _first_return_by_window(encounters: DataFrame, days: int) -> DataFrame:
    """Add ``first_return_date`` using a descending window over admission and discharge events.

    Each stay is exploded into its two events after the shuffle, so it is read and shuffled once.
    """
    descending_window = (
        Window.partitionBy("patient_id")
        .orderBy(F.coalesce("_admission", "discharge_date").desc(), "_is_admission")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    first_return_date = F.when(
        in_window("discharge_date", "_first", days), F.col("_first")
    )
    return (
        encounters.repartition("patient_id")
        .withColumn("_is_admission", F.explode(F.lit([False, True])))
        .withColumn("_admission", F.when(F.col("_is_admission"), F.col("admit_date")))
        .withColumn("_first", F.min("_admission").over(descending_window))
        .filter(~F.col("_is_admission"))
        .select(*encounters.columns, first_return_date.alias("first_return_date"))
    )


def _first_return_by_day(
    encounters: DataFrame, days: int, among: DataFrame | None = None
) -> DataFrame:
    """Add ``first_return_date`` using patient-day aggregates.

    If given, ``among`` is aggregated instead. It should hold the same encounters with a cheaper plan.
    """
    admit_date = F.when(F.col("admitted"), F.col("day"))
    return_dates = (
        _aggregate_patient_days(encounters if among is None else among)
        .withColumn(
            "first_return_date",
            F.min(admit_date).over(_preceding_days_window(F.desc("day"))),
        )
        .filter((F.col("discharges") > 0) & in_window("day", "first_return_date", days))
        .select("patient_id", F.col("day").alias("discharge_date"), "first_return_date")
    )
    return encounters.join(
        return_dates, ["patient_id", "discharge_date"], "left"
    ).select(*encounters.columns, "first_return_date")


def _aggregate_patient_days(encounters: DataFrame) -> DataFrame:
    """Aggregate to one row per patient and day with an admission or a discharge."""
    admission_event = F.struct(
        F.col("admit_date").alias("day"), F.lit(True).alias("admitted")
    )
    discharge_event = F.struct(
        F.col("discharge_date").alias("day"), F.lit(False).alias("admitted")
    )
    is_discharge = ~F.col("admitted")
    return (
        encounters.select(
            "patient_id",
            "encounter_id",
            F.inline(F.array(admission_event, discharge_event)),
        )
        .filter(F.isnotnull("day"))
        .groupBy("patient_id", "day")
        .agg(
            F.bool_or("admitted").alias("admitted"),
            F.count_if(is_discharge).alias("discharges"),
            F.max(F.when(is_discharge, F.col("encounter_id"))).alias(
                "last_discharged_id"
            ),
        )
    )


def _preceding_days_window(order: Column) -> WindowSpec:
    """Return a window over the patient's days that precede the current one in ``order``.

    An expanding frame is evaluated in linear time.
    """
    patient_window = Window.partitionBy("patient_id").orderBy(order)
    return patient_window.rowsBetween(Window.unboundedPreceding, -1)


def _value_at_last_discharge(column: str) -> Column:
    """Return the value of ``column`` on the patient's most recent prior day with a discharge."""
    value = F.when(F.col("discharges") > 0, F.col(column))
    return F.last(value, ignorenulls=True).over(_preceding_days_window(F.asc("day")))


def _with_last_discharge_day(encounters: DataFrame, days: int) -> DataFrame:
    """Add details of the last discharge day in the ``days`` before each admission, if any."""
    last_discharges = (
        _aggregate_patient_days(encounters)
        .withColumn("_day", _value_at_last_discharge("day"))
        .select(
            "patient_id",
            F.col("day").alias("admit_date"),
            F.col("admitted").alias("_admitted"),
            "_day",
            _value_at_last_discharge("_day").alias("_day_before"),
            _value_at_last_discharge("discharges").alias("_discharges"),
            _value_at_last_discharge("last_discharged_id").alias("_encounter_id"),
        )
        .filter(F.col("_admitted") & in_window("_day", "admit_date", days))
    )
    return encounters.join(last_discharges, ["patient_id", "admit_date"], "left")
