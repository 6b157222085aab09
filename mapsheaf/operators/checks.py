"""Validate features against field-level data quality rules."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    lit,
    nullif,
    struct,
    when,
)
from pyspark.sql.types import StringType

from mapsheaf.functions.names import quoted
from mapsheaf.model import FILE
from mapsheaf.sources.schema import attribute_names, get_dbf_field_name

_VIOLATION_TYPE = "struct<field_name string, reason string, found_value double>"
_NUMERIC_FIELDS = "__numeric_fields__"


class FieldRule(NamedTuple):
    """Whether a field is required, and its allowed numeric range; a bound of None means unbounded."""

    field_name: str
    is_required: bool
    min_value: float | None
    max_value: float | None

    @property
    def has_range(self) -> bool:
        return self.min_value is not None or self.max_value is not None


def with_violations(
    features: DataFrame, rules: Sequence[FieldRule], headers: DataFrame
) -> DataFrame:
    """Add the array column ``faults``, with the field_name, reason and found_value of each rule a feature violates.

    The reasons are missing (null, empty or absent from the shapefile), too_low and too_high. Range checks only
    apply to shapefiles that store the field as a number. If a column was widened to string, those shapefiles are
    looked up in the ``headers`` catalog, so ``features`` must have been read with provenance.
    """
    columns = {
        get_dbf_field_name(features.schema[name]): name
        for name in attribute_names(features.schema)
    }
    string_fields = {
        field
        for field, name in columns.items()
        if features.schema[name].dataType == StringType()
    }

    def check_rule(rule: FieldRule) -> Column:
        value = (
            col(quoted(columns[rule.field_name]))
            if rule.field_name in columns
            else lit(None)
        )
        number = value.try_cast("double")
        if rule.field_name in string_fields:
            value = nullif(value, lit(""))
            if rule.has_range:
                number = when(array_contains(_NUMERIC_FIELDS, rule.field_name), number)
        reason = (
            when(value.isNull() & rule.is_required, "missing")
            .when(number < lit(rule.min_value), "too_low")
            .when(number > lit(rule.max_value), "too_high")
        )
        return when(
            reason.isNotNull(),
            struct(lit(rule.field_name), reason, number).cast(_VIOLATION_TYPE),
        )

    if any(rule.has_range and rule.field_name in string_fields for rule in rules):
        numeric = F.filter("fields", lambda field: field["letter"].isin("N", "F"))[
            "name"
        ]
        features = features.join(
            headers.select(
                col("file_path").alias(FILE), numeric.alias(_NUMERIC_FIELDS)
            ),
            FILE,
        )
    violations = array_compact(
        array(*map(check_rule, rules)).cast(f"array<{_VIOLATION_TYPE}>")
    )
    return features.withColumn("faults", violations).drop(_NUMERIC_FIELDS)
