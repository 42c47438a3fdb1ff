"""Synthetic test data. All names and values are fictional, and many are deliberately malformed."""

import json
import math
import random
from datetime import UTC, date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from spatewatch.operators.selections import VIEW_REQUEST_SCHEMA
from spatewatch.schemas import (
    METRICS,
    OBSERVATION_SCHEMA,
    RAW_FIELDS,
    STORED_RISK_SCHEMA,
    TEXT_FILE_SCHEMA,
)
from spatewatch.sources.centroids import CENTROID_SCHEMA

RUN_REQUEST_SCHEMA = {
    "request_id": "bigint",
    "run_date": "date",
    "start_date": "string",
    "end_date": "string",
    "min_samples": "int",
}
SCHEMAS = {
    "observations": OBSERVATION_SCHEMA,
    "province_centroids": CENTROID_SCHEMA,
    "csv_files": TEXT_FILE_SCHEMA,
    "risk_history": STORED_RISK_SCHEMA,
    "snapshot_files": TEXT_FILE_SCHEMA,
    "run_requests": RUN_REQUEST_SCHEMA,
    "view_requests": VIEW_REQUEST_SCHEMA,
}
CENTROIDS = {
    "Alder": (100.0, 14.0),
    "Birch": (100.5, 14.5),
    "Cedar": (103.0, 17.0),
    "Marovan": (101.4, 15.2),
    "Na": (97.05, 20.95),
    "Éa'st, Bank": (105.0, 9.0),
    "Silent": (99.0, 8.0),
}
CSV_HEADER = ",".join(RAW_FIELDS)
CSV_RECORD = "2025-10-01 08:00,Alder,10.0,2.0,25.0,80.0,0"
NOON = datetime(2025, 10, 20, 12, tzinfo=UTC)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
    "array<int>": pa.list_(pa.int32()),
    STORED_RISK_SCHEMA["geometry"]: pa.struct(
        {"lon": pa.float64(), "lat": pa.float64()}
    ),
}
_INVALID_NUMBERS = (None, "", "NA", "NaN", "inf", "1e400", "1d", "0x1p3", "12,5", "๑๒")
_EDGE_CASE_FIELD_VALUES = {
    **dict.fromkeys(METRICS, (*_INVALID_NUMBERS, " 3.5\t", "+.5", "5.", "-0", "3e0")),
    "temperature_c": (*_INVALID_NUMBERS, " 27.5\t", "+27.", "2.7e1"),
    "is_flood": (None, "True", "0.9", "-3", "7", "3e10", " 1"),
    "province": (
        None,
        "",
        "NA",
        " ",
        "nan",
        " Alder\u3000",
        "alder",
        "Aldre",
        "Alder\u200b",
        "E\u0301a'st, Bank",
    ),
    "date": (
        *(
            None,
            "2025-02-30",
            "2568-10-01",
            "01/10/2025",
            "2025-10-1 8:00",
            "2025-10-05 24:00",
        ),
        *(
            "1678-01-01",
            "1970-01-01 00:00",
            "2025-03-09 02:30",
            "2025-10-31\xa0",
            "\t2025-10-01T00:00:00+07:00",
        ),
    ),
}


def create_arrow_table(rows, schema):
    return pa.Table.from_pylist(
        list(rows),
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in schema.items()}),
    )


def write_tables(output_dir, tables):
    for name, rows in tables.items():
        pq.write_table(
            create_arrow_table(rows, SCHEMAS[name]), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def make_centroid_rows():
    return [
        {"province": name, "lon": lon, "lat": lat}
        for name, (lon, lat) in CENTROIDS.items()
    ]


def make_reading(**changes):
    """Build a raw observation from valid defaults and overrides, converting numeric values to strings."""
    row = {**dict(zip(RAW_FIELDS, CSV_RECORD.split(","))), **changes}
    return {
        name: str(value) if isinstance(value, int | float) else value
        for name, value in row.items()
    }


def add_ingestion_metadata(rows, first_id=0):
    defaults = {
        "source_path": "feeds/gauges.csv",
        "received_at": datetime(2025, 10, 1, 9),
    }
    return [
        {"row_id": row_id, **defaults, **row}
        for row_id, row in enumerate(rows, first_id)
    ]


def make_risk_row(**changes):
    values = (
        "Alder",
        400,
        100,
        0.25,
        12.5,
        2.25,
        26.0,
        81.0,
        0.5,
        date(2025, 10, 13),
        date(2025, 10, 20),
    )
    return {
        **dict(
            zip(
                STORED_RISK_SCHEMA,
                (*values, NOON, "gauges.csv", {"lon": 100.0, "lat": 14.0}),
            )
        ),
        **changes,
    }


def feature(coordinates=(100.0, 14.0), without=(), **changes):
    properties = {
        name: value
        for name, value in make_risk_row(**changes).items()
        if name not in ("geometry", *without)
    }
    geometry = coordinates and {"type": "Point", "coordinates": coordinates}
    return {"type": "Feature", "properties": properties, "geometry": geometry}


def make_feature_collection(*features, crs=None):
    crs_member = {"crs": {"type": "name", "properties": {"name": crs}}} if crs else {}
    document = {"type": "FeatureCollection", **crs_member, "features": features}
    return json.dumps(document, indent=1, default=lambda value: value.isoformat())


def make_file_rows(contents):
    return [
        {"path": path, "modified_at": NOON, "content": content}
        for path, content in contents.items()
    ]


def generate_mutations(seeds, alphabet, count=30_000):
    """Yield random variants of the seed strings with up to three characters inserted, replaced or deleted."""
    rng = random.Random(1)
    for _ in range(count):
        chars = list(rng.choice(seeds))
        for _ in range(rng.randrange(4)):
            index = rng.randrange(len(chars) + 1)
            chars[index : index + rng.randrange(2)] = rng.choices(
                alphabet, k=rng.randrange(2)
            )
        yield "".join(chars)


def make_edge_case_tables():
    """Build small tables with a skewed province key, ties, duplicates, nulls and a range of malformed text."""
    rng = random.Random(7)
    observations = _make_edge_case_observations(rng)
    history = _make_edge_case_history(rng)
    return {
        "observations": add_ingestion_metadata(observations),
        "province_centroids": make_centroid_rows(),
        "csv_files": make_file_rows(_make_edge_case_csv_files(rng, observations)),
        "risk_history": history,
        "snapshot_files": make_file_rows(_make_edge_case_snapshots(history)),
        **_make_request_tables(),
    }


def make_tables_without_valid_readings():
    invalid_readings = [make_reading(date="soon"), make_reading(water_level_m=None)]
    return {
        **dict.fromkeys(SCHEMAS, ()),
        "observations": add_ingestion_metadata(invalid_readings),
        "province_centroids": make_centroid_rows(),
        **_make_request_tables(),
    }


def _make_edge_case_observations(rng):
    provinces = ["Marovan"] * 3 + [
        "Alder",
        "Birch",
        "Cedar",
        "Na",
        "Éa'st, Bank",
        "Atlantis",
    ]
    rows = []
    for _ in range(8000):
        province = rng.choice(provinces)
        days_ago = int(45 * rng.random() ** 2)
        observed_at = (
            datetime(2025, 10, 31)
            - timedelta(days=days_ago)
            + timedelta(seconds=rng.randrange(86400))
        )
        wetness = (
            0.7 * math.cos(days_ago / 4 + len(province) / 9) ** 2 + 0.3 * rng.random()
        )
        row = make_reading(
            date=str(observed_at)[: rng.choice((10, 16, 19, 19, 19))],
            province=province,
            rainfall_mm=f"{wetness * (300 if province == 'Atlantis' else 120):.1f}",
            water_level_m=f"{wetness * 9:.2f}",
            temperature_c=(
                None if province == "Na" else f"{31 - 8 * wetness + rng.random():.1f}"
            ),
            humidity_percent=(
                None if province == "Cedar" else f"{rng.uniform(60, 100):.1f}"
            ),
            is_flood=int(wetness > rng.gauss(0.7, 0.05)),
            source_path=rng.choice(
                ("feeds/north/gauges.csv", "feeds/south/gauges.csv", "loose.csv")
            ),
            received_at=observed_at
            + timedelta(hours=rng.choice((-1, 0.1, 0.2, 48, 49, 200))),
        )
        if rng.random() < 0.15:
            field = rng.choice(RAW_FIELDS)
            row[field] = (
                rng.choice(_EDGE_CASE_FIELD_VALUES[field]) if row[field] else None
            )
        rows.append(row)
    duplicates = [
        {**row, "source_path": "resent.csv"} for row in rng.sample(rows, 100)
    ] + [rows[0]] * 500
    return rng.sample(rows + duplicates, len(rows) + len(duplicates))


def _make_edge_case_history(rng):
    edge_case_values = {
        "province": (None, "ALDER", " Alder"),
        "sample_count": (None, 0, -1),
        "flood_events": (None, 401),
        "flood_rate": (None, math.nan, 0.3),
        "rainfall_mm_mean": (None, math.inf),
        "risk_score": (None, math.nan, -math.inf, -0.2, 1.7, 0.7),
        "event_start": (None, date(2025, 11, 1)),
        "event_end": (None, date(2025, 10, 21)),
        "detected_at": (
            None,
            datetime(2025, 8, 3, tzinfo=UTC),
            datetime(2025, 8, 2, 23, 59, 59, 999999, UTC),
        ),
        "source_dataset": (None,),
        "geometry": (
            None,
            {"lon": None, "lat": 14.0},
            {"lon": math.nan, "lat": 14.0},
            {"lon": 14.0, "lat": 100.0},
        ),
    }
    rows = [make_risk_row(province="Na", detected_at=datetime(2025, 7, 25, tzinfo=UTC))]
    for _ in range(400):
        row = make_risk_row(
            province=rng.choice(
                ("Marovan", "Marovan", "Alder", "Birch", "Éa'st, Bank")
            ),
            risk_score=rng.random(),
            detected_at=NOON
            - timedelta(
                days=5 * rng.randrange(-2, 25), microseconds=rng.choice((0, 0, 1))
            ),
            source_dataset=rng.choice(("gauges.csv", "radar.csv")),
        )
        for field in rng.sample(list(edge_case_values), rng.choice((0, 0, 1, 3))):
            row[field] = rng.choice(edge_case_values[field])
        rows.append(row)
    return rows + rng.sample(rows, 40)


def _make_edge_case_csv_files(rng, rows):
    def quote_field(value):
        return "" if value is None else '"' + value.replace('"', '""') + '"'

    contents = {
        "empty.csv": "\ufeff\r\n\n",
        "inbox/header only.csv": CSV_HEADER,
        "inbox/words.csv": f"{CSV_HEADER}\n{CSV_RECORD[:-1]}True\n{CSV_RECORD[:-1]}\n\n{CSV_RECORD[:-1]}False",
        "inbox/mixed.csv": f"{CSV_HEADER}\n{CSV_RECORD[:-1]}True\n{CSV_HEADER}\n{CSV_RECORD}\n2025-10-02,Birch\n",
        "inbox/overlong.csv": f"{CSV_HEADER}\n{CSV_RECORD},more\n",
        "inbox/cut off.csv": f'{CSV_HEADER}\n{CSV_RECORD}\n2025-10-02,"Bir',
        "inbox/misspelt.csv": f"{CSV_HEADER.replace('date', 'Date')}\n{CSV_RECORD}\n",
    }
    for part_number in range(8):
        fields, line_ending = rng.sample([*RAW_FIELDS, "remark"], 8), rng.choice(
            ("\n", "\r\n")
        )
        sampled_rows = [
            {**row, "remark": 'say "hi",\nthen go'} for row in rng.sample(rows, 80)
        ]
        lines = [
            ",".join(fields),
            *(
                ",".join(quote_field(row[name]) for name in fields)
                for row in sampled_rows
            ),
        ]
        contents[f"inbox/north/part {part_number}.csv"] = rng.choice(
            ("", "\ufeff")
        ) + line_ending.join(lines)
    return {**contents, "inbox/south/again.csv": contents["inbox/north/part 0.csv"]}


def _make_edge_case_snapshots(history):
    later_timestamp = NOON + timedelta(days=30, microseconds=5)
    existing_key = {name: history[0][name] for name in ("province", "detected_at")}
    contents = {
        "known": make_feature_collection(feature(**existing_key)),
        "lost": make_feature_collection(
            feature(detected_at=later_timestamp),
            feature(detected_at=later_timestamp, risk_score=0.9),
        ),
        "lost_again": make_feature_collection(
            feature(detected_at=later_timestamp, risk_score=0.1),
            crs="urn:ogc:def:crs:OGC:1.3:CRS84",
        ),
        "mercator": make_feature_collection(
            feature((11131949.0, 1574216.5), province="Éa'st, Bank"), crs="EPSG:3857"
        ),
        "utm": make_feature_collection(
            feature((607000.0, 1547000.0), province="Cedar"),
            crs="urn:ogc:def:crs:EPSG::32647",
        ),
        "mistyped": make_feature_collection(
            feature(
                None,
                province=7,
                sample_count="9",
                risk_score="high",
                event_end="2025-02-30",
            )
        ),
        "lacking": make_feature_collection(
            feature(without=("risk_score", "flood_rate"), province="Silent")
        ),
        "empty": make_feature_collection(),
        "cut_off": make_feature_collection(feature())[:-9],
        "foreign": '{"type": "Topology"}',
        "blank": "",
    }
    contents_by_path = {
        f"output/{len(name) % 3}/flood_risk_{name}.geojson": text
        for name, text in contents.items()
    }
    return {
        **contents_by_path,
        "flood_risk_loose.geojson": contents["known"],
        "output/z/flood_risk_a.json": contents["lost"],
    }


def _make_request_tables():
    windows = (
        *(
            (None, None),
            ("2025-10-01", None),
            ("", "2025-10-05"),
            ("2025-10-01", "2025-10-31"),
        ),
        *(
            ("2025-10-09", "2025-10-02"),
            (" 2025-10-01", "2025-10-05"),
            ("2025-02-30", "2025-10-05"),
        ),
        *(
            ("0001-01-01", "9999-12-31"),
            ("1999-01-01", "1999-01-08"),
            ("2025-10-30", "2025-10-30"),
        ),
    )
    runs = [
        (run_date, *window, min_samples)
        for run_date in (date(2025, 10, 20), date(2026, 1, 15))
        for window in windows
        for min_samples in (None, 0, 40)
    ]
    views = [
        (day, location, hours, points)
        for day in (None, date(2025, 10, 30), date(2024, 1, 1))
        for location in (None, "All locations", "Marovan", "marovan", "Na")
        for hours in (None, [], [18, 6, 18, None], [24], list(range(24)))
        for points in (None, 5)
    ]
    view_requests = [
        dict(zip(VIEW_REQUEST_SCHEMA, (request_id, *view)))
        for request_id, view in enumerate(views)
    ]
    return {
        "run_requests": [
            dict(zip(RUN_REQUEST_SCHEMA, (request_id, *run)))
            for request_id, run in enumerate(runs)
        ],
        "view_requests": view_requests + view_requests[:20],
    }
