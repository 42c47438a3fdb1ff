"""Test GeoJSON snapshot parsing and export. All snapshots are synthetic, and many are deliberately malformed."""

import json
import math
import os
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, concat, count, lit, repeat

from spatewatch.queries.inputs import Inputs
from spatewatch.queries.snapshots import (
    snapshot_export,
    snapshot_feature_lines,
    snapshot_points_reprojected,
)
from spatewatch.schemas import (
    PAGE_PROPERTIES,
    RISK_PROPERTIES_SCHEMA,
    RISK_RECORD_SCHEMA,
    TEXT_FILE_SCHEMA,
)
from spatewatch.sources import snapshots
from tests.made_up import (
    NOON,
    make_feature_collection,
    feature,
    generate_mutations,
    make_risk_row,
)
from tests.support import (
    assert_tables_equal,
    collect_by_key,
    create_df,
    records,
    collect_rows,
    create_text_files_df,
    to_utm,
    nullify_incomplete_points,
)

VALID_SNAPSHOT = make_feature_collection(feature())
JSON_TYPES = {
    "province": [str],
    "sample_count": [int],
    "risk_score": [int, float],
    "source_dataset": [str],
}


def create_snapshot_files_df(spark, contents):
    return create_text_files_df(
        spark,
        {f"flood_risk_{index:02}.geojson": text for index, text in enumerate(contents)},
    )


def parse_features_reference(text):
    """Return the features parsed by Python's JSON parser, or None if the text is not a valid FeatureCollection."""
    try:
        document = json.loads(text, parse_constant=int)
        features = (
            document["features"] if document["type"] == "FeatureCollection" else None
        )
    except (KeyError, TypeError, ValueError):
        return None
    return (
        features
        if isinstance(features, list)
        and all(isinstance(item, dict) for item in features)
        else None
    )


def extract_properties_reference(parsed_feature):
    properties = (
        parsed_feature["properties"]
        if isinstance(parsed_feature.get("properties"), dict)
        else {}
    )
    return [
        properties[name] if type(properties.get(name)) in allowed_types else None
        for name, allowed_types in JSON_TYPES.items()
    ]


def test_reports_snapshot_statuses(spark):
    cases = {
        VALID_SNAPSHOT: ("ok", [], 1),
        f"\n {VALID_SNAPSHOT}\r\n": ("ok", [], 1),
        make_feature_collection(): ("empty", [], 0),
        make_feature_collection(feature(None, risk_score=None, sample_count="many")): (
            "ok",
            [],
            1,
        ),
        make_feature_collection(
            feature(without=["risk_score"]), feature(without=["province"])
        ): ("ok", [], 2),
        make_feature_collection(feature(without=["risk_score", "flood_rate"])): (
            "missing_columns",
            ["flood_rate", "risk_score"],
            1,
        ),
        VALID_SNAPSHOT.replace("province", "Province"): (
            "missing_columns",
            ["province"],
            1,
        ),
        make_feature_collection({}, {"properties": None}, {"properties": [1]}): (
            "missing_columns",
            sorted(PAGE_PROPERTIES),
            3,
        ),
        VALID_SNAPSHOT.replace('"features"', '"crs": "unusual", "features"'): (
            "ok",
            [],
            1,
        ),
    }
    results = collect_rows(
        snapshots.check_snapshots(create_snapshot_files_df(spark, cases)).orderBy(
            "path"
        )
    )
    assert [tuple(row.values())[1:] for row in results] == list(cases.values())


def test_malformed_feature_collections_are_unreadable(spark):
    malformed_contents = [
        *(
            "",
            "null",
            "[]",
            "{}",
            "not json",
            f"[{VALID_SNAPSHOT}]",
            VALID_SNAPSHOT + VALID_SNAPSHOT,
            f"{VALID_SNAPSHOT},{VALID_SNAPSHOT}",
            f"{VALID_SNAPSHOT}]}}",
            f"{VALID_SNAPSHOT} x",
        ),
        *(VALID_SNAPSHOT[:length] for length in range(5, len(VALID_SNAPSHOT), 17)),
        VALID_SNAPSHOT[:-1],
        VALID_SNAPSHOT.replace("FeatureCollection", "Feature"),
        VALID_SNAPSHOT.replace('"Alder"', "'Alder'"),
        VALID_SNAPSHOT.replace("Alder", "Al\nder"),
        VALID_SNAPSHOT.replace("0.25", "NaN"),
        VALID_SNAPSHOT.replace("0.25,", "0.25"),
        VALID_SNAPSHOT.replace("26.0", "warm"),
        *(
            json.dumps({"type": "FeatureCollection", "features": value})
            for value in (None, {}, "", "many")
        ),
        *(make_feature_collection(feature(), item) for item in (None, 5, "text", [])),
    ]
    files_df = create_snapshot_files_df(spark, malformed_contents)
    assert set(
        collect_by_key(snapshots.check_snapshots(files_df), "path", "status").values()
    ) == {"unreadable"}
    assert snapshots.extract_snapshot_features(files_df).count() == 0


def test_fuzzed_snapshots_match_reference_parser(spark):
    minimal_feature = {
        "properties": {
            "province": "A",
            "sample_count": 12,
            "risk_score": 0.5,
            "source_dataset": "s",
        }
    }
    mistyped_feature = {
        "geometry": {"coordinates": [[1], 2]},
        "properties": {"sample_count": [{}], "risk_score": 1, "province": 3},
    }
    seeds = [
        json.dumps(json.loads(make_feature_collection(*features, crs="x")))
        for features in (
            [minimal_feature, minimal_feature],
            [mistyped_feature, minimal_feature],
            [{}],
        )
    ]
    mutations = generate_mutations(
        seeds, [*'{}[]",:\\ 0.-', "[]", "{}", '"x":', "null", "NaN", "},{"], count=8000
    )
    contents = {
        f"flood_risk_{index}.geojson": text for index, text in enumerate(mutations)
    }
    expected = {path: parse_features_reference(text) for path, text in contents.items()}
    files_df = create_text_files_df(spark, contents)

    feature_counts = collect_by_key(
        snapshots.check_snapshots(files_df), "path", "feature_count"
    )
    assert feature_counts == {
        path: None if features is None else len(features)
        for path, features in expected.items()
    }
    actual = (
        snapshots.extract_snapshot_features(files_df)
        .select("path", "feature_no", *JSON_TYPES)
        .collect()
    )
    assert {(path, feature_no): values for path, feature_no, *values in actual} == {
        (path, feature_no): extract_properties_reference(parsed_feature)
        for path, features in expected.items()
        for feature_no, parsed_feature in enumerate(features or (), 1)
    }


def test_duplicate_json_keys_parse_without_session_setting(spark, configure):
    configure("spark.sql.variant.allowDuplicateKeys", "false")
    mistyped_snapshot = make_feature_collection(feature(risk_score="high"), feature())
    duplicate_key_json = '{"a": 1, "a": 2}'
    contents = [
        mistyped_snapshot.replace('"features"', '"note": 1, "note": 2, "features"'),
        mistyped_snapshot.replace(
            '"features"', f'"crs": "text", "note": {duplicate_key_json}, "features"'
        ),
        mistyped_snapshot.replace('"gauges.csv"', f"[[{duplicate_key_json}, 3]]", 1),
        mistyped_snapshot.replace("0.25", f"[[{duplicate_key_json}, 3]]", 1),
    ]
    files_df = create_snapshot_files_df(spark, contents)
    assert [
        tuple(row)[1:] for row in snapshots.check_snapshots(files_df).collect()
    ] == [("ok", [], 2)] * 4
    scores = (
        snapshots.extract_snapshot_features(files_df)
        .orderBy("path", "feature_no")
        .select("risk_score")
        .collect()
    )
    assert scores == [(None,), (0.5,)] * 4


def test_type_mismatch_in_very_large_file_drops_no_features(spark):
    padded_feature = json.dumps(
        {"properties": {"risk_score": 0.5, "note": "x" * 10_000}}
    )
    prefix = '{"type": "FeatureCollection", "features": [{"properties": {"risk_score": "high"}}'
    suffix = "]}"
    content = concat(
        lit(prefix),
        repeat(lit(f",{padded_feature}"), col("id").cast("int")),
        lit(suffix),
    )
    files_df = spark.range(14_000, 14_001).select(
        lit("flood_risk_.geojson").alias("path"), content.alias("content")
    )
    assert snapshots.extract_snapshot_features(files_df).agg(
        count("*"), count("risk_score")
    ).first() == (14_001, 14_000)


def test_invalid_value_nullifies_only_the_affected_field(spark):
    invalid_properties = [
        *(("province", value) for value in (12, True, ["Alder"], {"name": "Alder"})),
        *(
            ("sample_count", value)
            for value in ("400", "", 400.5, True, 2**63, [400], {"n": {"m": 1}})
        ),
        *(
            ("risk_score", value)
            for value in ("0.5", "NaN", "Infinity", "", False, [0.5, [1]])
        ),
        *(
            ("event_end", value)
            for value in (20251020, "2025-02-30", "20/10/2025", "2025-10-20T25:00:00")
        ),
        *(("detected_at", value) for value in (1760961600, "2025-10-20", {"at": 1})),
    ]
    files_df = create_snapshot_files_df(
        spark,
        [
            make_feature_collection(
                feature(),
                *(feature(**{name: value}) for name, value in invalid_properties),
            )
        ],
    )
    valid_row, *invalid_rows = collect_rows(
        snapshots.extract_snapshot_features(files_df)
        .orderBy("feature_no")
        .drop("feature_no")
    )
    assert {
        name: valid_row[name] for name in RISK_PROPERTIES_SCHEMA
    }.items() <= make_risk_row().items()
    assert invalid_rows == [{**valid_row, name: None} for name, _ in invalid_properties]


def test_coordinates_require_point_with_numeric_x_and_y(spark):
    line_feature = {
        **feature(),
        "geometry": {"coordinates": [[1, 2], [3, 4]], "type": "LineString"},
    }
    invalid_features = [
        line_feature,
        {**feature(), "geometry": 7},
        *map(feature, (None, [1], ["1", "2"], [1, None], {"x": 1})),
    ]
    files_df = create_snapshot_files_df(
        spark, [make_feature_collection(*invalid_features, feature([100, 14.5, 3]))]
    )
    rows = collect_rows(
        snapshots.extract_snapshot_features(files_df).orderBy("feature_no")
    )
    assert [(row["x"], row["y"]) for row in rows] == [(None, None)] * len(
        invalid_features
    ) + [(100.0, 14.5)]
    assert {row["risk_score"] for row in rows} == {0.5}


def test_unsupported_crs_yields_null_coordinates(spark):
    crs_names = (None, "EPSG:3857", "EPSG:32647", "EPSG:2154")
    features_df = snapshots.extract_snapshot_features(
        create_snapshot_files_df(
            spark, [make_feature_collection(feature(), crs=name) for name in crs_names]
        )
    )
    for allow_utm, expected_srids in (
        (False, [4326, 3857, None, None]),
        (True, [4326, 3857, 32647, None]),
    ):
        points = collect_rows(
            snapshots.with_wgs84_coordinates(features_df, allow_utm).orderBy("path")
        )
        assert [point["source_srid"] for point in points] == expected_srids
        assert [point["lon"] is None for point in points] == [
            srid is None for srid in expected_srids
        ]


def test_utm_reprojection_round_trips(spark, inputs):
    source_coords_df = snapshots.extract_snapshot_features(
        inputs.table("snapshot_files")
    ).select("path", "feature_no", "x", "y")
    points_df = snapshot_points_reprojected(spark, inputs.folder).join(
        source_coords_df, ["path", "feature_no"]
    )
    utm_points = collect_rows(points_df.filter("source_srid = 32647"))
    assert utm_points
    for point in utm_points:
        assert to_utm(point["lon"], point["lat"], 32647) == pytest.approx(
            (point["x"], point["y"]), abs=0.5
        )


def test_latest_snapshot_is_selected_by_timestamp_then_path(spark):
    files = [
        ("a/flood_risk_9.geojson", NOON),
        ("a/flood_risk_1.geojson", NOON + timedelta(hours=1)),
        ("b/flood_risk_1.geojson", NOON + timedelta(hours=1)),
        ("b/Flood_risk_2.geojson", NOON + timedelta(hours=2)),
        ("flood_risk_c/other.geojson", NOON + timedelta(hours=2)),
    ]
    files_df = create_df(
        spark, [dict(zip(TEXT_FILE_SCHEMA, file)) for file in files], TEXT_FILE_SCHEMA
    )
    latest_snapshots = collect_by_key(
        snapshots.get_latest_snapshots(files_df), "path", "newest_overall"
    )
    assert latest_snapshots == {
        "a/flood_risk_1.geojson": False,
        "b/flood_risk_1.geojson": True,
    }
    assert snapshots.get_latest_snapshot_path(files_df) == "b/flood_risk_1.geojson"


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
def test_snapshot_export_round_trips(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    files_df = snapshot_export(spark, input_dir).selectExpr(
        "'flood_risk_.geojson' AS path", "document AS content"
    )
    actual_df = snapshots.with_wgs84_coordinates(
        snapshots.extract_snapshot_features(files_df)
    ).select(*RISK_RECORD_SCHEMA)
    expected_df = nullify_incomplete_points(
        Inputs(spark, input_dir).records.dropna(
            subset=["source_dataset", "detected_at"]
        )
    )
    assert_tables_equal(actual_df.toArrow(), expected_df.toArrow())
    assert actual_df.exceptAll(expected_df).isEmpty()


def test_feature_lines_contain_every_record(spark, odd_dir):
    features = [
        json.loads(row.feature)
        for row in snapshot_feature_lines(spark, odd_dir).collect()
    ]
    actual_df = snapshots.with_wgs84_coordinates(
        snapshots.extract_snapshot_features(
            create_snapshot_files_df(spark, [make_feature_collection(*features)])
        )
    )
    expected_df = nullify_incomplete_points(Inputs(spark, odd_dir).records)
    assert_tables_equal(
        actual_df.select(*RISK_RECORD_SCHEMA).toArrow(), expected_df.toArrow()
    )
