"""Read GeoJSON snapshots from a DataFrame of files (``path``, ``modified_at``, ``content``)."""

import fnmatch

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    col,
    count,
    expr,
    get,
    isnotnull,
    lit,
    posexplode,
    schema_of_variant,
    size,
    struct,
    when,
)

from spatewatch.functions import geo
from spatewatch.functions.numeric import finite
from spatewatch.functions.parsing import file_name, folder_name, iso_day_of, iso_instant
from spatewatch.operators.columns import alias_columns, with_columns_once
from spatewatch.operators.spreading import repartition_if_small
from spatewatch.schemas import PAGE_PROPERTIES, RISK_PROPERTIES_SCHEMA, to_ddl

SNAPSHOT_PREFIX = "flood_risk_"
SNAPSHOT_SUFFIX = ".geojson"
SNAPSHOT_PATTERN = f"{SNAPSHOT_PREFIX}*{SNAPSHOT_SUFFIX}"

_STRICT_JSON_OPTIONS = """map(
    'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', 'flawed', 'maxStringLen', '2147483647'
)"""
_CRS_DDL = "struct<properties struct<name variant>>"

# A string field would coerce the number 12 to text, whereas a variant preserves its JSON type.
_JSON_TYPE_OVERRIDES = {"string": "variant", "date": "string", "timestamp": "string"}
_TYPED_FEATURE_DDL = f"""struct<
    properties struct<{to_ddl({name: _JSON_TYPE_OVERRIDES.get(dtype, dtype) for name, dtype in RISK_PROPERTIES_SCHEMA.items()})}>,
    geometry struct<type string, coordinates array<variant>>
>"""

# Variants distinguish an explicit JSON null from a missing key.
_VARIANT_FEATURE_DDL = (
    f"struct<properties struct<{to_ddl(dict.fromkeys(PAGE_PROPERTIES, 'variant'))}>>"
)


def filter_snapshot_files(
    files_df: DataFrame, pattern: str = SNAPSHOT_PATTERN
) -> DataFrame:
    """Return the files whose name matches a glob pattern."""
    return files_df.filter(
        file_name(col("path")).rlike(rf"\A{fnmatch.translate(pattern)}\z")
    )


def get_latest_snapshots(files_df: DataFrame) -> DataFrame:
    """Return the most recently modified snapshot per folder, breaking ties by greatest path. Does not read content."""
    latest_df = (
        filter_snapshot_files(files_df)
        .groupBy(folder_name(col("path")).alias("folder"))
        .agg(_latest_file_agg().alias("newest"), count("*").alias("snapshot_count"))
    )
    is_latest_overall = (
        col("newest")
        == filter_snapshot_files(files_df).agg(_latest_file_agg()).scalar()
    )
    return latest_df.select(
        "folder",
        "newest.path",
        "newest.modified_at",
        "snapshot_count",
        is_latest_overall.alias("newest_overall"),
    )


def get_latest_snapshot_path(
    files_df: DataFrame, pattern: str = SNAPSHOT_PATTERN
) -> str | None:
    """Return the path of the most recently modified snapshot across all folders, or None if there is none."""
    return (
        filter_snapshot_files(files_df, pattern)
        .agg(_latest_file_agg()["path"])
        .first()[0]
    )


def check_snapshots(files_df: DataFrame, pattern: str = SNAPSHOT_PATTERN) -> DataFrame:
    """Return one row per snapshot with its ``status``: unreadable, empty, missing_columns or ok."""
    return _with_validation_status(
        repartition_if_small(filter_snapshot_files(files_df, pattern))
    ).drop("content")


def extract_snapshot_features(
    files_df: DataFrame, complete_only: bool = False, pattern: str = SNAPSHOT_PATTERN
) -> DataFrame:
    """Return one typed row per feature of every readable snapshot, with coordinates in the source CRS.

    A value of the wrong JSON type becomes null without affecting other fields. With ``complete_only``,
    snapshots missing a column required by the province page are also skipped.
    """
    snapshots_df = repartition_if_small(filter_snapshot_files(files_df, pattern))
    if complete_only:
        snapshots_df = _with_validation_status(snapshots_df).filter(
            col("status") == "ok"
        )
    features_df = _parse_snapshots(snapshots_df, _TYPED_FEATURE_DDL).select(
        "path", "crs_name", posexplode("features").alias("offset", "feature")
    )
    coordinates = when(
        col("feature.geometry.type") == "Point", col("feature.geometry.coordinates")
    )
    features_xy_df = with_columns_once(
        features_df,
        {
            axis: _variant_to_double(get(coordinates, index))
            for index, axis in enumerate("xy")
        },
    )
    converters = {
        "string": _variant_to_string,
        "bigint": lit,
        "double": finite,
        "date": iso_day_of,
        "timestamp": iso_instant,
    }
    is_point = geo.is_finite_point(col("x"), col("y"))
    return features_xy_df.select(
        "path",
        (col("offset") + 1).alias("feature_no"),
        *alias_columns(
            {
                name: converters[dtype](col(f"feature.properties.{name}"))
                for name, dtype in RISK_PROPERTIES_SCHEMA.items()
            }
        ),
        *alias_columns({axis: when(is_point, col(axis)) for axis in "xy"}),
        "crs_name",
    )


def with_wgs84_coordinates(features_df: DataFrame, utm: bool = False) -> DataFrame:
    """Add ``source_srid``, ``lon`` and ``lat`` for points in WGS84, Web Mercator or, optionally, UTM.

    All three are null for any other CRS, so unsupported coordinates are never mistaken for degrees.
    """
    x = col("x")
    y = col("y")
    srid = col("source_srid")
    point = when(srid == geo.WGS84, geo.lon_lat(x, y)).when(
        srid == geo.WEB_MERCATOR, geo.from_web_mercator(x, y)
    )
    if utm:
        point = point.when(geo.is_utm(srid), geo.from_utm(x, y, srid))
    return (
        features_df.withColumn("source_srid", geo.parse_srid(col("crs_name")))
        .withColumn("point", point)
        .withColumn("source_srid", when(isnotnull("point"), srid))
        .select("*", "point.*")
        .drop("point")
    )


def _latest_file_agg() -> Column:
    return F.max(struct("modified_at", "path"))


def _parse_snapshots(snapshots_df: DataFrame, feature_ddl: str) -> DataFrame:
    """Add ``crs_name`` and ``features``, which is null unless the file is a single valid FeatureCollection.

    Clean files are parsed once. The parser does not distinguish type mismatches from syntax errors, so
    other files are revalidated against a minimal schema in which no type mismatch can occur. Their
    features are then parsed individually, so readability never depends on ``feature_ddl``.
    """
    typed_sql, minimal_sql, raw_sql = (
        _feature_collection_sql(*ddls)
        for ddls in (
            (_CRS_DDL, feature_ddl),
            ("string", "struct<type string>"),
            ("string", "string"),
        )
    )
    fallback_sql = f"""transform(array({raw_sql}), raw -> struct(
        from_json(raw.crs, '{_CRS_DDL}', {_STRICT_JSON_OPTIONS}) AS crs,
        transform(raw.features, item -> from_json(item, '{feature_ddl}', {_STRICT_JSON_OPTIONS})) AS features
    ))[0]"""
    collection_sql = (
        f"coalesce({typed_sql}, if({minimal_sql} IS NULL, NULL, {fallback_sql}))"
    )
    hashed_df = snapshots_df.selectExpr("*", "string(xxhash64(content)) AS seal")
    parsed_df = hashed_df.selectExpr("*", f"inline(array({collection_sql}))")
    return with_columns_once(
        parsed_df, {"crs_name": _variant_to_string(col("crs.properties.name"))}
    )


def _feature_collection_sql(crs_ddl: str, feature_ddl: str) -> str:
    """Build SQL that parses ``crs`` and ``features``, yielding null unless the file is one FeatureCollection of these types.

    Spark's JSON parser ignores anything after the first value. To detect trailing content, the text is parsed
    as the first element of an array whose second must be a sentinel holding the content hash (``seal``).
    """
    wrapped_sql = """concat('{"items":[', content, ',{"seal":"', seal, '"}]}')"""
    schema_ddl = f"items array<struct<type string, crs {crs_ddl}, features array<{feature_ddl}>, seal string>>, flawed string"
    collection_sql = "get(whole.items, 0)"
    sentinel_sql = "get(whole.items, 1)"
    return f"""transform(array(from_json({wrapped_sql}, '{schema_ddl}', {_STRICT_JSON_OPTIONS})), whole -> if(
        whole.flawed IS NULL AND {sentinel_sql}.seal = seal AND {collection_sql}.type = 'FeatureCollection'
            AND forall({collection_sql}.features, item -> item IS NOT NULL),
        struct({collection_sql}.crs AS crs, {collection_sql}.features AS features),
        NULL
    ))[0]"""


def _with_validation_status(snapshots_df: DataFrame) -> DataFrame:
    missing_columns = array(
        *(
            expr(
                f"if(forall(features, item -> item.properties.{name} IS NULL), '{name}', NULL)"
            )
            for name in sorted(PAGE_PROPERTIES)
        )
    )
    feature_count = array_size("features")
    status = (
        when(feature_count.isNull(), "unreadable")
        .when(feature_count == 0, "empty")
        .when(size("missing_columns") > 0, "missing_columns")
        .otherwise("ok")
    )
    return (
        _parse_snapshots(snapshots_df, _VARIANT_FEATURE_DDL)
        .withColumn(
            "missing_columns",
            when(feature_count > 0, array_compact(missing_columns)).when(
                feature_count == 0, array()
            ),
        )
        .withColumns({"status": status, "feature_count": feature_count.cast("bigint")})
        .select("path", "status", "missing_columns", "feature_count", "content")
    )


def _variant_to_string(value: Column) -> Column:
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def _variant_to_double(value: Column) -> Column:
    return when(
        ~schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast("double")
    )
