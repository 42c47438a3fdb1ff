"""Column names and table schemas shared across the library."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

SchemaSpec = Mapping[str, str]

METRICS = ("rainfall_mm", "water_level_m", "temperature_c", "humidity_percent")
MEAN_COLUMNS = tuple(f"{metric}_mean" for metric in METRICS)

# Fields required in every source dataset.
RAW_FIELDS = ("date", "province", *METRICS, "is_flood")

# Deduplication key: readings are duplicates if these cleaned values are equal.
READING_VALUE_COLUMNS = ("observed_at", "province", *METRICS, "is_flood")

OBSERVATION_SCHEMA = {
    "row_id": "bigint",
    **dict.fromkeys(RAW_FIELDS, "string"),
    "remark": "string",
    "source_path": "string",
    "received_at": "timestamp_ntz",
}

READING_SCHEMA = {
    "observed_at": "timestamp_ntz",
    "obs_date": "date",
    "province": "string",
    **dict.fromkeys(METRICS, "double"),
    "is_flood": "int",
}

TEXT_FILE_SCHEMA = {"path": "string", "modified_at": "timestamp", "content": "string"}

PROVINCE_SCORE_SCHEMA = {
    "province": "string",
    "sample_count": "bigint",
    "flood_events": "bigint",
    "flood_rate": "double",
    **dict.fromkeys(MEAN_COLUMNS, "double"),
    "risk_score": "double",
    "event_start": "date",
    "event_end": "date",
}

POINT_SCHEMA = {"lon": "double", "lat": "double"}

RISK_PROPERTIES_SCHEMA = {
    **PROVINCE_SCORE_SCHEMA,
    "detected_at": "timestamp",
    "source_dataset": "string",
}

# Jobs use flat coordinate columns; the stored risk table nests them in a struct.
RISK_RECORD_SCHEMA = {**RISK_PROPERTIES_SCHEMA, **POINT_SCHEMA}
STORED_RISK_SCHEMA = {
    **RISK_PROPERTIES_SCHEMA,
    "geometry": "struct<lon: double, lat: double>",
}

# Properties required by the province page, in addition to the geometry.
PAGE_PROPERTIES = (
    "province",
    "sample_count",
    "flood_events",
    "flood_rate",
    "rainfall_mm_mean",
    "water_level_m_mean",
    "risk_score",
    "detected_at",
)


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns; ``columns`` holds their sorted names."""

    def __init__(self, input_name: str, columns: Iterable[str]):
        self.columns = sorted(columns)
        super().__init__(
            f"{input_name} lacks required columns: {', '.join(self.columns)}"
        )


def require_columns(
    df: DataFrame, required_columns: Iterable[str], input_name: str
) -> DataFrame:
    """Return ``df`` unchanged, or fail fast if a required column is missing."""
    missing_columns = set(required_columns) - set(df.columns)
    if missing_columns:
        raise MissingColumnsError(input_name, missing_columns)
    return df


def to_ddl(schema: SchemaSpec) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())
