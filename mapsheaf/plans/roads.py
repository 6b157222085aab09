"""Reports on the archive's roads. Links on a sheet border are duplicated in both sheets and may conflict."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    grouping,
    lit,
    struct,
    unix_date,
    when,
)

from mapsheaf.functions import measures, names
from mapsheaf.model import GEOMETRY, POLYLINE
from mapsheaf.operators.ranking import first_per_key
from mapsheaf.plans.inputs import (
    ADMIN_AREAS,
    SOURCE_COLUMNS,
    POINTS_OF_INTEREST,
    ROAD_RULES,
    ROADS,
    restore_archive_folder,
    features,
    resolve_output_folder,
)
from mapsheaf.sources.layers import create_view
from mapsheaf.sources.tables import StoredTable

__all__ = [
    "sql_view_query",
    "sql_old_edition_report",
    "border_link_dedup",
    "road_rules_join",
    "road_length_rollup",
]

_CLASS_SUMMARY_SQL = """
SELECT CLASS,
       count(*) AS n_features,
       count(DISTINCT LINK_ID) AS n_links,
       count_if(ONEWAY = 'true') AS n_one_way,
       sum(coalesce(array_size(__geometry__.lines), 0)) AS n_lines,
       avg(WIDTH) AS mean_width,
       string(max(date(SURVEYED))) AS last_surveyed
FROM archive_roads
GROUP BY CLASS
"""
_OLD_EDITIONS_SQL = """
SELECT region, edition,
       count_if(layer = 'area') AS n_areas,
       count_if(layer = 'road') AS n_roads,
       count_if(layer = 'poi') AS n_pois,
       sum(POP) AS population,
       string(min(surveyed)) AS oldest_survey,
       count(DISTINCT category) AS n_categories
FROM (SELECT region, edition, 'area' AS layer, POP, NULL AS surveyed, NULL AS category FROM old_areas
      UNION ALL SELECT region, edition, 'road', NULL, date(SURVEYED), NULL FROM old_roads
      UNION ALL SELECT region, edition, 'poi', NULL, NULL, CATEGORY FROM old_pois)
GROUP BY region, edition
"""


def sql_view_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize roads by class using the SQL view ``archive_roads``, which reads only the required columns."""
    columns = ("LINK_ID", "CLASS", "WIDTH", "ONEWAY", "SURVEYED", GEOMETRY)
    create_view(
        spark,
        "archive_roads",
        restore_archive_folder(spark, data_dir),
        ROADS.name,
        schema=ROADS.schema(*columns),
    )
    return spark.sql(_CLASS_SUMMARY_SQL)


def sql_old_edition_report(
    spark: SparkSession, data_dir: str, current_edition: str = "2023b"
) -> DataFrame:
    """Summarize the features in old editions using SQL views that read only those partitions and one field each."""
    archive_dir = restore_archive_folder(spark, data_dir)
    old_edition_filter = [["edition", "<", current_edition]]
    view_specs = {
        "old_areas": (ADMIN_AREAS, "POP"),
        "old_roads": (ROADS, "SURVEYED"),
        "old_pois": (POINTS_OF_INTEREST, "CATEGORY"),
    }
    for view_name, (layer, field) in view_specs.items():
        schema = f"region int, edition string, {layer.schema(field)}"
        create_view(
            spark,
            view_name,
            archive_dir,
            layer.name,
            schema=schema,
            folderFilter=old_edition_filter,
        )
    return spark.sql(_OLD_EDITIONS_SQL)


def border_link_dedup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a deduplicated road table with the latest surveyed feature per link, and flag conflicting speeds."""
    roads = features(
        spark, data_dir, ROADS, "LINK_ID", "NAME", "SPEED", "SURVEYED", GEOMETRY
    )
    deduplicated = first_per_key(
        roads.where("LINK_ID IS NOT NULL"),
        ["LINK_ID"],
        latest_survey_order(),
        count("*").alias("n_features"),
        count_distinct("file_path").alias("n_sets"),
        coalesce(F.min("SPEED") < F.max("SPEED"), lit(False)).alias("speed_conflict"),
    )
    links_table = StoredTable(spark, resolve_output_folder(spark, output, "links"))
    links_table.replace(deduplicated)
    return links_table.read()


def road_rules_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join road links with a summary of their traffic rules, keeping unmatched links and rules."""
    roads = _read_road_lengths(spark, data_dir, "CLASS").where("LINK_ID IS NOT NULL")
    links = first_per_key(roads, ["LINK_ID"], struct(*SOURCE_COLUMNS))
    distinct_rules = (
        features(spark, data_dir, ROAD_RULES, "LINK_ID", "RULE", "AMOUNT", "SINCE")
        .drop(*SOURCE_COLUMNS)
        .distinct()
    )
    rule_summary = (
        distinct_rules.where("LINK_ID IS NOT NULL")
        .groupBy("LINK_ID")
        .agg(
            count("*").alias("n_rules"),
            F.min(when(col("RULE") == "weight", col("AMOUNT"))).alias("weight_limit"),
            F.max("SINCE").alias("latest_since"),
        )
    )
    return links.join(rule_summary, "LINK_ID", "full").select(
        "LINK_ID",
        col("rec").isNotNull().alias("has_road"),
        "CLASS",
        "length_km",
        coalesce("n_rules", lit(0)).alias("n_rules"),
        "weight_limit",
        "latest_since",
    )


def road_length_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up road and lane kilometres by region and class, with subtotals, counting each link once."""
    fallback_key = when(col("LINK_ID").isNull(), struct(*SOURCE_COLUMNS))
    roads = _read_road_lengths(spark, data_dir, "CLASS", "LANES").withColumn(
        "unidentified", fallback_key
    )
    links = first_per_key(roads, ["LINK_ID", "unidentified"], struct(*SOURCE_COLUMNS))
    grain = (
        when(grouping("region") == 1, "all")
        .when(grouping("CLASS") == 1, "region")
        .otherwise("class")
    )
    links_with_region = links.withColumn(
        "region", names.extract_partition_value(col("file_path"), "region")
    )
    totals = links_with_region.rollup("region", "CLASS").agg(
        grain.alias("grain"),
        count("*").alias("n_links"),
        coalesce(F.sum("length_km"), lit(0.0)).alias("length_km"),
        coalesce(F.sum(col("length_km") * col("LANES")), lit(0.0)).alias("lane_km"),
    )
    return totals.select("grain", "region", "CLASS", "n_links", "length_km", "lane_km")


def latest_survey_order() -> Column:
    """Return a sort key for a link's features: SURVEYED descending with nulls last, then file and record."""
    surveyed_desc = -unix_date(col("SURVEYED").try_cast("date"))
    return struct(surveyed_desc.isNull(), surveyed_desc, *SOURCE_COLUMNS)


def _read_road_lengths(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read roads with their geometry replaced by its length, to avoid shuffling the geometry."""
    roads = features(spark, data_dir, ROADS, "LINK_ID", *columns, GEOMETRY)
    return roads.withColumn("length_km", measures.length(GEOMETRY, POLYLINE)).drop(
        GEOMETRY
    )
