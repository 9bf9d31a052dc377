"""Care site network analysis: geographic access and patient flow between sites."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.functions.text import non_blank
from chartlake.functions.times import utc_date
from chartlake.operators.graphs import page_rank
from chartlake.operators.nearest import find_nearest_site
from chartlake.operators.sequences import with_preceding_aggregates
from chartlake.workspace import materialize


def find_nearest_sites(patients: DataFrame, organizations: DataFrame) -> DataFrame:
    """Find the site nearest to each patient's home, excluding rows without valid coordinates."""

    def select_valid_locations(
        df: DataFrame, id_column: str, id_alias: str
    ) -> DataFrame:
        valid_locations = df.where(non_blank(id_column)).where(
            "abs(lat) <= 90 AND abs(lon) <= 180"
        )
        return valid_locations.select(F.col(id_column).alias(id_alias), "lat", "lon")

    homes = select_valid_locations(patients, "patient_id", "point")
    sites = select_valid_locations(organizations, "organization_id", "site")
    return find_nearest_site(homes, sites).toDF(
        "patient_id", "organization_id", "distance_km"
    )


def compute_referral_ranks(encounters: DataFrame) -> DataFrame:
    """Compute each site's inbound and outbound counts and PageRank in the transition graph.

    A transition is a pair of consecutive encounters for one patient at different sites.
    """
    visits = (
        encounters.where(
            non_blank("patient_id", "organization_id") & F.isnotnull("start_at")
        )
        .select("patient_id", "start_at", "organization_id")
        .distinct()
        .withColumn("visit", F.struct("start_at", "organization_id"))
    )
    visits_with_previous = with_preceding_aggregates(
        visits,
        ["patient_id"],
        F.col("visit"),
        utc_date("start_at"),
        previous=(F.max, "visit"),
    )
    edges = materialize(
        visits_with_previous.selectExpr(
            "previous.organization_id AS source", "organization_id AS target"
        )
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )
    nodes = edges.selectExpr("target AS node")
    ranks = page_rank(nodes, edges.where("source != target"))
    return ranks.toDF("organization_id", "moves_in", "moves_out", "score")
