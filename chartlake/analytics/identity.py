"""Deterministic record linkage: find patient IDs that belong to the same person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.functions.text import non_blank
from chartlake.operators.graphs import connected_components
from chartlake.operators.joins import skew_join
from chartlake.operators.similarity import expand_to_id_pairs, find_similar_text_pairs

ID_DOCUMENT_COLUMNS = ("social_security_number", "drivers_license", "passport_number")
# Placeholder that sites enter for an unknown social security number.
PLACEHOLDER_SSN = "000-00-0000"


def paper_number(paper: str) -> Column:
    """Return the ID document number in column ``paper``, or null if empty or a placeholder."""
    placeholders = ["", PLACEHOLDER_SSN] if paper == "social_security_number" else [""]
    return F.when(~F.col(paper).isin(placeholders), F.col(paper))


def cluster_by_id_documents(patients: DataFrame) -> DataFrame:
    """Cluster patient IDs that are transitively linked by shared ID document numbers.

    Patients sharing a document are linked to their minimum ID rather than pairwise, so a widely
    shared number adds only one edge per patient.
    """
    valid_patients = patients.where(non_blank("patient_id"))
    documents = valid_patients.select(
        F.col("patient_id").alias("a"),
        F.posexplode(F.array(*map(paper_number, ID_DOCUMENT_COLUMNS))).alias(
            "paper", "number"
        ),
    ).where("number IS NOT NULL")
    shared_documents = (
        documents.groupBy("paper", "number")
        .agg(F.min("a").alias("b"), F.count("*").alias("holders"))
        .where("holders > 1")
    )
    edges = skew_join(documents, shared_documents, ["paper", "number"])
    components = connected_components(edges).toDF("patient_id", "cluster_id")
    cluster_sizes = components.groupBy("cluster_id").agg(
        (F.count("*") + 1).alias("cluster_size")
    )
    members = valid_patients.join(components, "patient_id", "left").selectExpr(
        "patient_id", "coalesce(cluster_id, patient_id) AS cluster_id"
    )
    return skew_join(members, cluster_sizes, ["cluster_id"], "left").fillna(
        {"cluster_size": 1}
    )


def find_similar_name_pairs(patients: DataFrame) -> DataFrame:
    """Find all patient pairs with the same birth date and a name edit distance of at most two."""
    patient_names = patients.where(
        non_blank("patient_id", "first_name", "last_name") & F.isnotnull("birth_date")
    ).selectExpr(
        "patient_id", "birth_date", "lower(first_name || ' ' || last_name) AS name"
    )
    pairs = expand_to_id_pairs(
        find_similar_text_pairs(patient_names, "birth_date", "name"), patient_names
    )
    return pairs.toDF("patient_a", "patient_b", "birth_date", "name_distance")
