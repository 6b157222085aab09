import re

from mapsheaf.plans import inventory, profiling
from tests.support.compare import check, group_by, known, mean, rows
from tests.support.dataset import GEOMETRY_COLUMN

BBOX_SCHEMA = "x_min double, y_min double, x_max double, y_max double"
FIELD_PROFILE_SCHEMA = "own_layer string, field_name string, n_values bigint"


def group_features_by_field(data, field_type=None):
    """Return the features that have each field, keyed by (own_layer, field name)."""
    pairs = [
        (field, feature)
        for feature in data.features()
        for field in feature.set.fields
        if field_type in (None, field.kind)
    ]
    groups = group_by(pairs, lambda pair: (pair[1].set.own_layer, pair[0].name))
    return {key: [feature for _, feature in group] for key, group in groups.items()}


def test_geometry_type_catalog(spark, data):
    expected = [
        (
            shapefile.path,
            shapefile.own_layer,
            shapefile.code,
            shapefile.family,
            shapefile.code in (11, 13, 15, 18),
            len(shapefile.records),
            len(shapefile.fields),
            *shapefile.box,
        )
        for shapefile in data.sets
    ]
    schema = """file_path string, own_layer string, shape_code int, family string, has_z boolean,
        n_records bigint, n_fields int"""
    check(
        inventory.geometry_type_catalog(spark, data.folder),
        f"{schema}, {BBOX_SCHEMA}",
        expected,
    )


def test_field_descriptors(spark, data):
    expected = [
        (shapefile.path, ordinal, *field, field.kind, True)
        for shapefile in data.sets
        for ordinal, field in enumerate(shapefile.fields, 1)
    ]
    schema = """file_path string, ordinal int, field_name string, dbf_type string, field_length int,
        decimal_count int, spark_type string, is_nullable boolean"""
    check(inventory.field_descriptors(spark, data.folder), schema, expected)


def test_layer_schema_inference(spark, data):
    expected = []
    for layer, shapefiles in group_by(
        data.sets, lambda shapefile: shapefile.own_layer
    ).items():
        column_defs = []
        for shapefile in shapefiles:
            column_defs += [
                (field.name, field.kind, field.width, field.decimals, ord(field.letter))
                for field in shapefile.fields
            ]
            column_defs += [(GEOMETRY_COLUMN, shapefile.family, None, None, None)] * (
                shapefile.family != "none"
            )
        for ordinal, (name, group) in enumerate(
            group_by(column_defs, lambda column_def: column_def[0]).items(), 1
        ):
            types, (_, first_type, *metadata) = {
                column_def[1] for column_def in group
            }, group[0]
            merged_type = (
                first_type
                if len(types) == 1
                else (
                    "mixed"
                    if name == GEOMETRY_COLUMN
                    else "string" if "string" in types else "double"
                )
            )
            expected.append(
                (layer, name, ordinal, first_type, merged_type, *metadata, len(group))
            )
    schema = """own_layer string, column_name string, ordinal int, first_type string, read_type string,
        field_length bigint, decimal_count bigint, field_type bigint, n_sets bigint"""
    check(inventory.layer_schema_inference(spark, data.folder), schema, expected)


def test_layer_listing(spark, data):
    expected = [
        (
            *key,
            len(shapefiles),
            sum(len(shapefile.records) for shapefile in shapefiles),
            len({tuple(shapefile.fields) for shapefile in shapefiles}),
            sum(
                len(shapefile.parts["dbf"]) + len(shapefile.parts.get("shp", b""))
                for shapefile in shapefiles
            ),
            max(shapefile.row["modified_at"] for shapefile in shapefiles),
        )
        for key, shapefiles in group_by(
            data.sets, lambda shapefile: (shapefile.own_layer, shapefile.family)
        ).items()
    ]
    schema = """own_layer string, family string, n_sets bigint, n_records bigint, n_layouts bigint,
        total_bytes bigint, last_modified timestamp"""
    check(inventory.layer_listing(spark, data.folder), schema, expected)


def test_spec_conformance(spark, data):
    specs_by_layer = group_by(
        data.table("layer_specs"), lambda spec: spec["layer_name"]
    )
    expected = []
    for shapefile in data.sets:
        expected_defs = {
            spec["field_name"]: "{dbf_type}({field_length},{decimal_count})".format(
                **spec
            )
            for spec in specs_by_layer[shapefile.own_layer]
        }
        actual_defs = {
            name: f"{dbf_type}({width},{decimals})"
            for name, dbf_type, width, decimals in shapefile.fields
        }
        if not expected_defs:
            expected.append(
                (
                    shapefile.path,
                    "",
                    "unknown_layer",
                    None,
                    None,
                    shapefile.row["surveyor"],
                )
            )
            continue
        for name in {*expected_defs, *actual_defs}:
            expected_def = expected_defs.get(name)
            actual_def = actual_defs.get(name)
            if expected_def != actual_def:
                problem = (
                    "missing"
                    if not actual_def
                    else (
                        "extra"
                        if not expected_def
                        else "type" if expected_def[0] != actual_def[0] else "size"
                    )
                )
                expected.append(
                    (
                        shapefile.path,
                        name,
                        problem,
                        expected_def,
                        actual_def,
                        shapefile.row["surveyor"],
                    )
                )
    schema = """file_path string, field_name string, problem string, expected_def string,
        found_def string, surveyor string"""
    check(inventory.spec_conformance(spark, data.folder), schema, expected)


def test_sidecar_audit(spark, data):
    files_by_base = group_by(
        data.table("archive_files"),
        lambda row: re.sub(r"\.[^/]*$", "", row["file_path"]),
    )
    originals, expected = {}, []
    for base in sorted(files_by_base):
        components = {
            row["file_path"][len(base) :]: row["file_bytes"]
            for row in files_by_base[base]
        }
        has_component = [
            extension in components
            for extension in (".dbf", ".shp", ".shx", ".prj", ".cpg")
        ]
        status = ["unread", "attributes_only", "no_index", "complete"][
            [*has_component[:3], False].index(False)
        ]
        original = (
            originals.setdefault((base.rpartition("/")[2], components[".dbf"]), base)
            if has_component[0]
            else base
        )
        total_bytes = sum(map(len, components.values()))
        expected.append(
            (
                base,
                *has_component,
                len(components) - sum(has_component),
                total_bytes,
                status,
                None if original == base else original,
            )
        )
    schema = """base string, has_dbf boolean, has_shp boolean, has_shx boolean, has_prj boolean, has_cpg boolean,
        n_other bigint, total_bytes bigint, verdict string, copy_of string"""
    check(inventory.sidecar_audit(spark, data.folder), schema, expected)


def test_archive_damage_scan(spark, data):
    expected = [
        (shapefile.path, len(shapefile.features), None) for shapefile in data.sets
    ]
    check(
        inventory.archive_damage_scan(spark, data.folder),
        "file_path string, n_features bigint, damage string",
        expected,
    )


def test_sheet_coverage(spark, data):
    sheet_shapefiles = [
        shapefile for shapefile in data.sets if re.match(r"Z\d", shapefile.stem)
    ]
    by_sheet_and_layer = group_by(
        sheet_shapefiles,
        lambda shapefile: (
            int(re.match(r"Z(\d+)", shapefile.stem)[1]),
            shapefile.own_layer,
        ),
    )
    expected = []
    for sheet_id in data.once("map_sheets"):
        for layer in data.once("layer_specs"):
            counts = [
                len(shapefile.features)
                for shapefile in by_sheet_and_layer[sheet_id, layer]
            ]
            expected.append(
                (
                    sheet_id,
                    layer,
                    len(counts),
                    sum(counts),
                    "present" if any(counts) else "empty" if counts else "missing",
                )
            )
    schema = "sheet_id bigint, layer_name string, n_sets bigint, n_features bigint, status string"
    check(inventory.sheet_coverage(spark, data.folder), schema, expected)


def expected_numeric_profile(data, field_type, agg_func):
    for (layer, name), features in group_features_by_field(data, field_type).items():
        values = known(feature[name] for feature in features)
        stats = (
            (min(values), max(values), agg_func(values))
            if values
            else (None, None, None)
        )
        yield layer, name, len(values), len(features) - len(values), *stats


def test_integer_field_profile(spark, data):
    schema = f"{FIELD_PROFILE_SCHEMA}, n_null bigint, min_value bigint, max_value bigint, total decimal(38,0)"
    check(
        profiling.integer_field_profile(spark, data.folder),
        schema,
        expected_numeric_profile(data, "bigint", sum),
    )


def test_real_field_profile(spark, data):
    schema = f"{FIELD_PROFILE_SCHEMA}, n_null bigint, min_value double, max_value double, mean_value double"
    check(
        profiling.real_field_profile(spark, data.folder),
        schema,
        expected_numeric_profile(data, "double", mean),
        1e-12,
    )


def test_approx_field_distinct(spark, data):
    actual = rows(
        profiling.approx_field_distinct(spark, data.folder),
        f"{FIELD_PROFILE_SCHEMA}, n_distinct bigint",
    )
    features_by_field = group_features_by_field(data)
    assert sorted(row[:2] for row in actual) == sorted(features_by_field)
    for layer, name, n_values, estimate in actual:
        values = [
            feature.stored[name]
            for feature in features_by_field[layer, name]
            if feature.stored[name]
        ]
        assert n_values == len(values)
        assert abs(estimate - len(set(values))) <= 0.03 * len(set(values))


def test_field_null_profile(spark, data):
    def get_columns(shapefile):
        return {field.name for field in shapefile.fields} | (
            {GEOMETRY_COLUMN} if shapefile.family != "none" else set()
        )

    expected = []
    for layer, shapefiles in group_by(
        data.sets, lambda shapefile: shapefile.own_layer
    ).items():
        for name in set().union(*map(get_columns, shapefiles)):
            values = [
                feature[name]
                for shapefile in shapefiles
                if name in get_columns(shapefile)
                for feature in shapefile.features
            ]
            n_absent = sum(len(shapefile.features) for shapefile in shapefiles) - len(
                values
            )
            n_null = values.count(None)
            n_empty = values.count("")
            expected.append(
                (layer, name, n_absent, n_null, n_empty, len(values) - n_null - n_empty)
            )
    schema = "own_layer string, column_name string, n_absent bigint, n_null bigint, n_empty bigint, n_filled bigint"
    check(profiling.field_null_profile(spark, data.folder), schema, expected)
