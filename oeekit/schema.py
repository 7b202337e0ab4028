"""Column names and types of the production log and its inputs."""

from __future__ import annotations

from pyspark.sql import types as T

# The stored production log, in table order.
LOG_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("day", T.DateType()),
        T.StructField("week", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("machine", T.StringType()),
        T.StructField("machine_type", T.StringType()),
        T.StructField("operator", T.StringType()),
        T.StructField("fault_code", T.StringType()),
        T.StructField("fault_category", T.StringType()),
        T.StructField("iso_category", T.StringType()),
        T.StructField("department", T.StringType()),
        T.StructField("fault_description", T.StringType()),
        T.StructField("downtime", T.DoubleType()),
        T.StructField("product", T.StringType()),
        T.StructField("quantity", T.DoubleType()),
        T.StructField("scrap", T.DoubleType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)
LOG_COLUMNS = [f.name for f in LOG_SCHEMA.fields]

# Columns that describe a production record, i.e. everything but the storage id and time.
CONTENT_COLUMNS = [c for c in LOG_COLUMNS if c not in ("record_id", "created_at")]

# The OEE grain: one row per day, line, machine, product and operator.
GRAIN_KEYS = ["day", "line", "machine", "product", "operator"]

# Rows produced by ingest (CSV reports, workbooks, manual entries) before they get ids.
INGEST_TEXT_COLUMNS = [
    "line",
    "machine",
    "machine_type",
    "operator",
    "fault_code",
    "fault_category",
    "iso_category",
    "department",
    "fault_description",
]
MEASURE_COLUMNS = ["downtime", "quantity", "scrap"]

# Header names accepted on import. Reports use either the log's English names or the
# French export names; both map to the log column on the right.
HEADER_ALIASES = {
    "day": "day",
    "week": "week",
    "line": "line",
    "machine": "machine",
    "machine_type": "machine_type",
    "operator": "operator",
    "fault_code": "fault_code",
    "fault_category": "fault_category",
    "iso_category": "iso_category",
    "department": "department",
    "fault_description": "fault_description",
    "downtime": "downtime",
    "product": "product",
    "quantity": "quantity",
    "scrap": "scrap",
    "date_jour": "day",
    "semaine": "week",
    "ligne": "line",
    "code_machine": "machine",
    "type_machine": "machine_type",
    "operateur": "operator",
    "code_probleme": "fault_code",
    "categorie_panne": "fault_category",
    "categorie_iso": "iso_category",
    "departement_resp": "department",
    "description_probleme": "fault_description",
    "temps_arret": "downtime",
    "produit": "product",
    "quantite": "quantity",
    "rebuts": "scrap",
}

# A header row must name all three of one of these sets (after trim and lower-case).
REQUIRED_HEADER_SETS = (
    ("date_jour", "quantite", "temps_arret"),
    ("day", "quantity", "downtime"),
)

# Defaults for text columns a report does not carry at all.
LINE_DEFAULT = "Non défini"
TEXT_DEFAULT = "N/A"

# Hand-keyed entries from the entry form.
ENTRY_SCHEMA = T.StructType(
    [
        T.StructField("entry_id", T.LongType()),
        T.StructField("submitted_at", T.TimestampType()),
        T.StructField("day", T.DateType()),
        T.StructField("line", T.StringType()),
        T.StructField("machine", T.StringType()),
        T.StructField("operator", T.StringType()),
        T.StructField("product", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("scrap", T.LongType()),
        T.StructField("downtime", T.LongType()),
        T.StructField("fault_code", T.StringType()),
        T.StructField("fault_description", T.StringType()),
    ]
)

FAULT_CODE_SCHEMA = T.StructType(
    [
        T.StructField("fault_code", T.StringType()),
        T.StructField("fault_category", T.StringType()),
        T.StructField("fault_description", T.StringType()),
        T.StructField("iso_category", T.StringType()),
        T.StructField("department", T.StringType()),
    ]
)

REPORT_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("text", T.StringType()),
    ]
)

WORKBOOK_CELL_SCHEMA = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("sheet", T.IntegerType()),
        T.StructField("sheet_name", T.StringType()),
        T.StructField("row", T.IntegerType()),
        T.StructField("col", T.IntegerType()),
        T.StructField("text", T.StringType()),
        T.StructField("number", T.DoubleType()),
        T.StructField("date_style", T.BooleanType()),
    ]
)
