import datetime
import struct

from mapsheaf.plans import intake, streams, updates
from mapsheaf.sources.tables import StoredTable
from tests.support import plane
from tests.support.compare import LINES_TYPE, POINT, check, group_by
from tests.support.dataset import GEOMETRY_COLUMN

SET_KEY_SCHEMA = "delivery_id bigint, stem string"
POI = f"POI_ID bigint, NAME string, CATEGORY bigint, RATING double, {GEOMETRY_COLUMN} {POINT}"
POI_COLUMNS = f"POI_ID NAME CATEGORY RATING {GEOMETRY_COLUMN}"
VALUE_SCHEMA = (
    f"NAME string, CLASS bigint, SPEED double, {GEOMETRY_COLUMN} {LINES_TYPE}"
)
VALUE_COLUMNS = f"NAME CLASS SPEED {GEOMETRY_COLUMN}"


def release(one):
    return one.row["issued_at"], one.row["delivery_id"]


def group_edits_by_link(data):
    sets = sorted(
        data.sound("ROAD_CHANGE"),
        key=lambda file_set: (*release(file_set), file_set.path),
    )
    edits = [
        edit
        for file_set in sets
        for edit in file_set.features
        if edit["LINK_ID"] is not None and edit["EDIT"] in ("U", "D")
    ]
    return group_by(edits, lambda edit: edit["LINK_ID"])


def get_point_sets(data):
    """Return the first archived POI set and the latest valid delivered POI set, each keyed by stem."""
    archived = {
        file_set.stem: file_set for file_set in reversed(data.layer_sets("POI"))
    }
    return archived, {
        file_set.stem: file_set for file_set in sorted(data.sound("POI"), key=release)
    }


def test_delivery_validation(spark, data, tmp_path):
    expected = []
    for file_set in data.deliveries:
        counts = [None] * 3
        if file_set.status == "sound":
            counts = (
                len(file_set.records),
                len(file_set.records) - len(file_set.features),
                sum(feature[GEOMETRY_COLUMN] is None for feature in file_set.features),
            )
        expected.append(
            (file_set.row["delivery_id"], file_set.stem, file_set.status, *counts)
        )
    schema = f"{SET_KEY_SCHEMA}, status string, n_records bigint, n_deleted bigint, n_null_shapes bigint"
    check(intake.delivery_validation(spark, data.folder, tmp_path), schema, expected)

    files = [
        (
            file_set.row["delivery_id"],
            f"{file_set.stem}.{extension}",
            file_set.status,
            file_set.parts[extension],
        )
        for file_set in data.deliveries
        for extension in file_set.parts
    ]
    accepted_files = {
        (path.parent.name, path.name): path.read_bytes()
        for path in tmp_path.glob("accepted/*/*")
    }
    valid_files = {
        (f"delivery={delivery_id}", name): content
        for delivery_id, name, status, content in files
        if status == "sound"
    }
    assert accepted_files == {
        key: content for key, content in valid_files.items() if content is not None
    }
    quarantined_df = (
        StoredTable(spark, tmp_path / "quarantine")
        .read()
        .select("delivery_id", "file_name", "status", "file_bytes")
    )
    check(quarantined_df, None, [file for file in files if file[2] != "sound"])


def test_shx_index_rebuild(spark, data, tmp_path):
    actual_df = intake.shx_index_rebuild(spark, data.folder, tmp_path)
    expected = []
    for file_set in data.sound():
        delivery_id, old_shx, shp = (
            file_set.row["delivery_id"],
            file_set.parts.get("shx"),
            file_set.parts["shp"],
        )
        entries = b"".join(struct.pack(">ii", *shape[:2]) for shape in file_set.shapes)
        index_status = (
            "missing"
            if old_shx is None
            else "right" if old_shx[100:] == entries else "stale"
        )
        expected += [
            (delivery_id, file_set.stem, rec, *shape[:2], index_status)
            for rec, shape in enumerate(file_set.shapes, 1)
        ]
        header = shp[:24] + struct.pack(">i", 50 + len(entries) // 2) + shp[28:100]
        assert (
            tmp_path / f"delivery={delivery_id}/{file_set.stem}.shx"
        ).read_bytes() == header + entries
    check(
        actual_df,
        f"{SET_KEY_SCHEMA}, rec bigint, offset_words bigint, length_words bigint, old_index string",
        expected,
    )


def test_header_box_audit(spark, data):
    expected = []
    for file_set in data.sound():
        records = [
            [vertex for path in shape[2] or [] for vertex in path]
            for shape in file_set.shapes
        ]
        bbox = plane.box([vertex for record in records for vertex in record])
        n_outside = sum(
            not all(
                plane.boxes_intersect(file_set.box, vertex[:2] * 2) for vertex in record
            )
            for record in records
        )
        verdict = (
            "empty"
            if not bbox
            else "exact" if bbox == file_set.box else "wrong" if n_outside else "loose"
        )
        expected.append(
            (
                file_set.row["delivery_id"],
                file_set.stem,
                *(bbox or [None] * 4),
                verdict,
                n_outside,
            )
        )
    schema = f"{SET_KEY_SCHEMA}, x_min double, y_min double, x_max double, y_max double, verdict string, n_outside bigint"
    check(intake.header_box_audit(spark, data.folder), schema, expected)


def test_road_change_upsert_is_idempotent(spark, data, tmp_path):
    archived = group_by(
        data.features("ROAD_GENERAL1"), lambda feature: feature["LINK_ID"]
    )
    links = {
        link_id: max(group, key=lambda feature: feature["SURVEYED"] or "")
        for link_id, group in archived.items()
        if link_id is not None
    }
    links |= {
        link_id: edits[-1] for link_id, edits in group_edits_by_link(data).items()
    }
    columns = f"LINK_ID NAME CLASS LANES WIDTH SPEED ONEWAY SURVEYED {GEOMETRY_COLUMN}"
    expected = [
        (*link.pick(columns), link.set.row.get("delivery_id"))
        for link in links.values()
        if link["EDIT"] != "D"
    ]
    schema = f"""LINK_ID bigint, NAME string, CLASS bigint, LANES bigint, WIDTH double, SPEED double, ONEWAY string,
        SURVEYED string, {GEOMETRY_COLUMN} {LINES_TYPE}, delivery_id bigint"""
    for _ in range(2):
        check(
            updates.road_change_upsert(spark, data.folder, tmp_path), schema, expected
        )


def test_road_version_history(spark, data):
    expected = []
    for link_id, edits in group_edits_by_link(data).items():
        version_ends = [
            (edit.set.row["issued_at"], edit["EDIT"]) for edit in edits[1:]
        ] + [(None, None)]
        versions = [
            (edit, end) for edit, end in zip(edits, version_ends) if edit["EDIT"] == "U"
        ]
        for version_no, (edit, end) in enumerate(versions, 1):
            issued_at, delivery_id = release(edit.set)
            expected.append(
                (
                    link_id,
                    version_no,
                    issued_at,
                    *end,
                    delivery_id,
                    *edit.pick(VALUE_COLUMNS),
                )
            )
    schema = """LINK_ID bigint, version_no int, valid_from timestamp, valid_to timestamp,
        ended_by string, delivery_id bigint"""
    check(
        updates.road_version_history(spark, data.folder),
        f"{schema}, {VALUE_SCHEMA}",
        expected,
    )


def test_poi_set_replace_is_idempotent(spark, data, tmp_path):
    archived, delivered = get_point_sets(data)
    expected = [
        (stem, feature.rec, file_set.row.get("delivery_id"), *feature.pick(POI_COLUMNS))
        for stem, file_set in (archived | delivered).items()
        for feature in file_set.features
    ]
    for _ in range(2):
        check(
            updates.poi_set_replace(spark, data.folder, tmp_path),
            f"stem string, rec bigint, delivery_id bigint, {POI}",
            expected,
        )


def test_poi_release_diff(spark, data):
    (archived, delivered), expected = get_point_sets(data), []
    for stem in archived.keys() & delivered.keys():
        old, new = (
            {poi["POI_ID"]: poi for poi in reversed(sets[stem].features)}
            for sets in (archived, delivered)
        )
        for poi_id in {*old, *new} - {None}:
            row = stem, poi_id, delivered[stem].row["delivery_id"]
            if poi_id not in old or poi_id not in new:
                expected.append((*row, "added" if poi_id in new else "removed", ""))
            elif changed_fields := [
                name
                for name in POI_COLUMNS.split()
                if old[poi_id][name] != new[poi_id][name]
            ]:
                expected.append((*row, "changed", ",".join(changed_fields)))
    schema = "stem string, POI_ID bigint, delivery_id bigint, change_kind string, changed_fields string"
    check(updates.poi_release_diff(spark, data.folder), schema, expected)


def test_stream_delivery_ingest(spark, data, tmp_path):
    expected = [
        (
            file_set.row["delivery_id"],
            file_set.stem,
            feature.rec,
            ready_at,
            *feature.pick(POI_COLUMNS),
        )
        for file_set in data.sound("POI")
        for ready_at in [
            max(
                file_set.row["rows"][extension]["arrived_at"]
                for extension in ("dbf", "shp")
            )
        ]
        for feature in file_set.features
    ]
    check(
        streams.stream_delivery_ingest(spark, data.folder, tmp_path),
        f"{SET_KEY_SCHEMA}, rec bigint, ready_at timestamp, {POI}",
        expected,
    )
    invalid_sets = [
        (file_set.row["delivery_id"], file_set.stem, file_set.status)
        for file_set in data.deliveries
        if file_set.stem.endswith("_POI")
        and file_set.status in ("bad_dbf", "bad_shp", "count_mismatch")
    ]
    check(
        StoredTable(spark, tmp_path / "unsound_sets").read().drop("dbf", "shp"),
        None,
        invalid_sets,
    )


def test_stream_road_upsert(spark, data):
    expected = []
    for link_id, edits in group_edits_by_link(data).items():
        is_removed = edits[-1]["EDIT"] == "D"
        values = [None] * 4 if is_removed else edits[-1].pick(VALUE_COLUMNS)
        expected.append(
            (link_id, is_removed, *release(edits[-1].set)[::-1], *values, len(edits))
        )
    schema = f"LINK_ID bigint, is_removed boolean, delivery_id bigint, issued_at timestamp, {VALUE_SCHEMA}, n_edits bigint"
    check(streams.stream_road_upsert(spark, data.folder), schema, expected)


def test_stream_overdue_sets(spark, data):
    expected = []
    for file_set in data.deliveries:
        arrivals = sorted(
            (row["arrived_at"], extension)
            for extension, row in file_set.row["rows"].items()
            if extension in ("dbf", "shp")
        )
        (first_at, first_extension), (last_at, last_extension) = (
            arrivals[0],
            arrivals[-1],
        )
        if len(arrivals) == 1:
            expected.append(
                (
                    file_set.row["delivery_id"],
                    file_set.stem,
                    "unfinished",
                    "shp" if first_extension == "dbf" else "dbf",
                    first_at,
                    None,
                )
            )
        elif (delay := last_at - first_at) > datetime.timedelta(days=1):
            expected.append(
                (
                    file_set.row["delivery_id"],
                    file_set.stem,
                    "late",
                    last_extension,
                    first_at,
                    int(delay.total_seconds()),
                )
            )
    schema = f"{SET_KEY_SCHEMA}, status string, awaited string, first_at timestamp, wait_seconds bigint"
    check(streams.stream_overdue_sets(spark, data.folder), schema, expected)
