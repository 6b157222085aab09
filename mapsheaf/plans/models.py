"""Jobs that impute missing values in the feature tables using models trained on labelled rows.

Labelled rows whose id is divisible by five form the holdout set. They receive predictions but are excluded
from training, and the holdout metric is logged and written to a single-row table in ``output``.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    get,
    hypot,
    least,
    lit,
    log1p,
    sqrt,
    try_divide,
    when,
)

from mapsheaf import runtime
from mapsheaf.functions import geometry, measures
from mapsheaf.functions.building import is_finite
from mapsheaf.model import GEOMETRY, POLYGON, POLYLINE
from mapsheaf.plans.inputs import BUILDINGS, STREETS, resolve_output_folder
from mapsheaf.sources.tables import StoredTable

__all__ = ["building_usage_model", "street_speed_model"]

HOLDOUT_MODULUS = 5
# Shrinkage prior: a sheet's speed offset nears full weight only with many more training streets than this.
SHEET_PRIOR_STREETS = 10

_MISSING_VALUE = -1.0
_log = logging.getLogger(__name__)


def building_usage_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict each building's usage from its footprint, floor count and construction year with a decision tree."""
    area = col("area")
    perimeter = col("perimeter")
    footprints_df = BUILDINGS.read_usable(
        spark,
        data_dir,
        _assign_data_split("building_id", col("usage_label").isNotNull()),
        "usage_label",
        "floors",
        "built_year",
        measures.area(GEOMETRY).alias("area"),
        measures.length(GEOMETRY, POLYGON).alias("perimeter"),
        geometry.vertex_count(GEOMETRY, POLYGON).alias("corners"),
    )
    feature_cols = {
        name: col(name)
        for name in ("floors", "built_year", "area", "perimeter", "corners")
    }
    feature_cols["compactness"] = try_divide(area, perimeter * perimeter)
    buildings_df, train_df = _prepare_features(footprints_df, feature_cols)

    predictions_df = buildings_df.withColumn(
        "predicted_label", lit(None).cast("string")
    )
    if train_df is not None:
        stages = [
            StringIndexer(inputCol="usage_label", outputCol="label"),
            VectorAssembler(inputCols=list(feature_cols), outputCol="features"),
            DecisionTreeClassifier(
                maxDepth=6, maxBins=64, minInstancesPerNode=3, seed=1
            ),
        ]
        label_indexer, assembler, tree_model = (
            Pipeline(stages=stages).fit(train_df).stages
        )
        predicted_label = get(lit(label_indexer.labels), col("prediction").cast("int"))
        predictions_df = tree_model.transform(
            assembler.transform(buildings_df)
        ).withColumn("predicted_label", predicted_label)
    accuracy = avg((col("predicted_label") == col("usage_label")).cast("int"))
    _log_holdout_score(
        predictions_df,
        accuracy.alias("accuracy"),
        resolve_output_folder(spark, output, "usage-model"),
    )
    return predictions_df.select(
        "building_id", "data_role", "usage_label", "predicted_label"
    )


def street_speed_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict each street's speed by linear regression on its attributes and geometry, plus a per-sheet offset."""
    geometry_col = col(GEOMETRY)
    speed = col("speed_kmh")
    start, end = geometry.line_endpoints(geometry_col)
    raw_features_df = STREETS.read_usable(
        spark,
        data_dir,
        _assign_data_split("street_id", is_finite(speed)),
        "speed_kmh",
        "sheet_id",
        "lanes",
        "one_way",
        # Add a prefix because the encoder rejects null and empty labels.
        concat_ws(" ", lit("class"), "road_class").alias("class"),
        measures.length(GEOMETRY, POLYLINE).alias("length"),
        hypot(end[0] - start[0], end[1] - start[1]).alias("chord"),
    )
    feature_cols = {
        "log_lanes": coalesce(log1p("lanes"), lit(0.0)),
        "lanes_unknown": col("lanes").isNull(),
        "is_one_way": col("one_way").eqNullSafe(True),
        "log_length": log1p("length"),
        "straightness": least(try_divide("chord", "length"), lit(1.0)),
    }
    streets_df, train_df = _prepare_features(raw_features_df, feature_cols)

    predictions_df = streets_df.withColumn("predicted_kmh", lit(None).cast("double"))
    if train_df is not None:
        stages = [
            StringIndexer(inputCol="class", outputCol="class_no", handleInvalid="keep"),
            OneHotEncoder(inputCol="class_no", outputCol="classes"),
            VectorAssembler(inputCols=["classes", *feature_cols], outputCol="features"),
            LinearRegression(labelCol="speed_kmh", regParam=0.01),
        ]
        scored_df = (
            Pipeline(stages=stages)
            .fit(train_df)
            .transform(streets_df)
            .select(*streets_df.columns, "prediction")
        )
        sheet_offset = F.sum(speed - col("prediction")) / (
            count("*") + SHEET_PRIOR_STREETS
        )
        sheet_offsets_df = runtime.checkpoint(
            scored_df.where("data_role = 'train'")
            .groupBy("sheet_id")
            .agg(sheet_offset.alias("level"))
        )
        adjusted_speed = col("prediction") + coalesce("level", lit(0.0))
        predictions_df = scored_df.join(
            sheet_offsets_df, "sheet_id", "left"
        ).withColumn("predicted_kmh", adjusted_speed)
    rmse = sqrt(avg(F.pow(col("predicted_kmh") - speed, 2)))
    _log_holdout_score(
        predictions_df,
        rmse.alias("rmse_kmh"),
        resolve_output_folder(spark, output, "speed-model"),
    )
    return predictions_df.select("street_id", "data_role", "speed_kmh", "predicted_kmh")


def _assign_data_split(id_column: str, is_labelled: Column) -> Column:
    labelled_split = when(col(id_column) % HOLDOUT_MODULUS == 0, "test").otherwise(
        "train"
    )
    return when(is_labelled, labelled_split).otherwise("unlabelled").alias("data_role")


def _prepare_features(
    df: DataFrame, feature_cols: dict[str, Column]
) -> tuple[DataFrame, DataFrame | None]:
    """Cast model features to double, replacing null and non-finite values with a sentinel.

    Return the checkpointed DataFrame and its training rows, or None in their place if there are none.
    """
    numeric_cols = {
        name: column.cast("double") for name, column in feature_cols.items()
    }
    imputed_cols = {
        name: when(is_finite(column), column).otherwise(_MISSING_VALUE)
        for name, column in numeric_cols.items()
    }
    is_training = col("data_role") == "train"
    prepared_df, counts = runtime.checkpoint_with(
        df.withColumns(imputed_cols), training=count_if(is_training)
    )
    return prepared_df, prepared_df.where(is_training) if counts["training"] else None


def _log_holdout_score(predictions_df: DataFrame, metric: Column, folder: str) -> None:
    metrics_table = StoredTable(predictions_df.sparkSession, folder)
    metrics_table.replace(
        predictions_df.where("data_role = 'test'").agg(
            count("*").alias("n_test_rows"), metric
        )
    )
    _log.info("Held-out score in %s: %s", folder, metrics_table.read().first().asDict())
