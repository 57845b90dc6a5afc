"""Entity resolution: link patient records that probably belong to the same person."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstar.operators.components import connected_components, build_group_edges
from wardstar.operators.readmissions import flag_readmissions
from wardstar.operators.skew import join_lookup
from wardstar.sources.scratch import stage

# Placeholders entered for unknown values. They must not be used to match records.
UNKNOWN_ZIP_CODES = ("", "00000")
UNKNOWN_BIRTH_DATE = date(1900, 1, 1)


def cluster_identities(patients: DataFrame) -> DataFrame:
    """Return each patient's ``person_id`` (the minimum ID in its cluster) and ``cluster_size``.

    Records match on medical record number, or on birth date, gender and zip code together.
    Matching is transitive: each cluster is a connected component of the match graph.
    """
    with_mrn = patients.filter(F.col("mrn") != "")
    with_demographics = patients.filter(
        ~F.col("zip_code").isin(*UNKNOWN_ZIP_CODES)
        & (F.col("birth_date") != UNKNOWN_BIRTH_DATE)
    )
    edges = build_group_edges(with_mrn, ["mrn"], "patient_id").union(
        build_group_edges(
            with_demographics, ["birth_date", "gender", "zip_code"], "patient_id"
        )
    )
    non_root_members = connected_components(edges).toDF("patient_id", "person_id")
    cluster_sizes = non_root_members.groupBy("person_id").agg(
        (F.count("*") + 1).alias("cluster_size")
    )
    clustered = join_lookup(non_root_members, cluster_sizes, "person_id").unionByName(
        cluster_sizes.withColumn("patient_id", F.col("person_id"))
    )
    return patients.join(clustered, "patient_id", "left").select(
        "patient_id",
        F.coalesce("person_id", "patient_id").alias("person_id"),
        F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
    )


def find_cross_id_readmissions(encounters: DataFrame, patients: DataFrame) -> DataFrame:
    """Return discharges where the same person was readmitted only under a different patient ID."""
    linked_patients = stage(
        cluster_identities(patients).filter(F.col("cluster_size") > 1)
    )
    stays = stage(
        join_lookup(encounters, linked_patients, "patient_id").select(
            "encounter_id", "patient_id", "person_id", "admit_date", "discharge_date"
        )
    )
    unmatched = flag_readmissions(stays, "any").filter(F.isnull("first_return_date"))
    flagged_by_person = flag_readmissions(
        stays.withColumn("patient_id", F.col("person_id")), "any"
    )
    return unmatched.select(
        "encounter_id", "patient_id", "person_id", "discharge_date"
    ).join(
        flagged_by_person.select("encounter_id", "first_return_date").dropna(),
        "encounter_id",
    )
