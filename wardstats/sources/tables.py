"""Table contracts and readers for the hospital model.

Each stored table is one Parquet dataset named ``<location>/<name>.parquet``.
A :class:`TableContract` records the declared column types, the column
comments, which columns are required, the primary key, natural keys and the
links to parent tables.  Readers always pass the declared schema, so no type is
inferred and only the columns a plan uses are scanned.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column as SqlColumn
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONTH = "stored_month"  # the folders of a table stored by month


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    comment: str = ""
    required: bool = False
    max_length: int | None = None  # character limit of declared text columns
    max_digits: int | None = None  # digit limit of declared whole numbers


@dataclass(frozen=True)
class TableContract:
    name: str
    columns: tuple[Column, ...]
    primary_key: tuple[str, ...]
    unique_keys: tuple[tuple[str, ...], ...] = ()
    foreign_keys: tuple[tuple[str, str, str], ...] = ()  # (column, parent, parent column)
    parents: tuple[str, ...] = field(default=())
    month_of: str | None = None  # the time whose month names the folder of a row, in snapshots written by month

    @property
    def schema(self) -> T.StructType:
        return T.StructType([
            T.StructField(c.name, c.dtype, True, {"comment": c.comment} if c.comment else {})
            for c in self.columns
        ])

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def required(self) -> list[str]:
        return [c.name for c in self.columns if c.required]

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)


LONG, INT, STR, NTZ = T.LongType(), T.IntegerType(), T.StringType(), T.TimestampNTZType()


def money(precision: int) -> T.DecimalType:
    return T.DecimalType(precision, 2)


# The declared model: charges, stays and the price list carry the declared
# column comments; the report tables' columns follow how the reports use them.
ADM_PRC = TableContract(
    "adm_prc",
    (
        Column("adprc_no", LONG, "Admission procedure identifier (PK)", True, max_digits=7),
        Column("adprc_date_time", NTZ, "Date and time this procedure was carried out for this admission", True),
        Column("adprc_pat_cost", money(7), "Charge to patient for this procedure", True),
        Column("adprc_items_cost", money(6), "Total patient charge for extra items required", True),
        Column("adm_no", LONG, "Admission number (PK)", True, max_digits=6),
        Column("proc_code", LONG, "Procedure code (PK)", True, max_digits=5),
    ),
    primary_key=("adprc_no",),
    unique_keys=(("adprc_date_time", "adm_no"),),
    foreign_keys=(("adm_no", "admission", "adm_no"), ("proc_code", "proc_catalog", "proc_code")),
    parents=("admission", "proc_catalog"),
    month_of="adprc_date_time",
)

ADMISSION = TableContract(
    "admission",
    (
        Column("adm_no", LONG, "Admission number (PK)", True, max_digits=6),
        Column("adm_date_time", NTZ, "Admission date and time", True),
        Column("adm_discharge", NTZ, "Discharge date and time"),
        Column("adm_total_cost", money(8), "Admission total cost"),
        Column("patient_id", LONG, "Patient admitted"),
        Column("doctor_id", LONG, "Supervising doctor"),
    ),
    primary_key=("adm_no",),
    foreign_keys=(("patient_id", "patient", "patient_id"), ("doctor_id", "doctor", "doctor_id")),
    parents=("patient", "doctor"),
    month_of="adm_date_time",
)

PROC_CATALOG = TableContract(
    "proc_catalog",
    (
        Column("proc_code", LONG, "Procedure code (PK)", True, max_digits=5),
        Column("proc_name", STR, "Procedure Name", True, max_length=100),
        Column("proc_description", STR, "Procedure Description", True, max_length=300),
        Column("proc_time", INT, "Standard time required for this procedure in mins", True, max_digits=3),
        Column("proc_std_cost", money(7), "Standard cost for procedure", True),
    ),
    primary_key=("proc_code",),
    unique_keys=(("proc_name",),),
)

PATIENT = TableContract(
    "patient",
    (
        Column("patient_id", LONG, "Patient identifier (PK)"),
        Column("patient_fname", STR, "Patient first name"),
        Column("patient_lname", STR, "Patient last name"),
        Column("patient_dob", NTZ, "Patient date of birth"),
    ),
    primary_key=("patient_id",),
)

DOCTOR = TableContract(
    "doctor",
    (
        Column("doctor_id", LONG, "Doctor identifier (PK)"),
        Column("doctor_title", STR, "Doctor title"),
        Column("doctor_fname", STR, "Doctor first name"),
        Column("doctor_lname", STR, "Doctor last name"),
        Column("doctor_phone", STR, "Doctor contact phone number"),
    ),
    primary_key=("doctor_id",),
)

SPECIALITY = TableContract(
    "speciality",
    (
        Column("spec_code", LONG, "Speciality code (PK)"),
        Column("spec_description", STR, "Speciality description"),
    ),
    primary_key=("spec_code",),
)

DOCTOR_SPECIALITY = TableContract(
    "doctor_speciality",
    (
        Column("doctor_id", LONG, "Doctor identifier (PK, FK)"),
        Column("spec_code", LONG, "Speciality code (PK, FK)"),
    ),
    primary_key=("doctor_id", "spec_code"),
    foreign_keys=(("doctor_id", "doctor", "doctor_id"), ("spec_code", "speciality", "spec_code")),
    parents=("doctor", "speciality"),
)

COSTCENTRE = TableContract(
    "costcentre",
    (
        Column("cc_code", STR, "Cost centre code (PK)"),
        Column("cc_title", STR, "Cost centre title"),
    ),
    primary_key=("cc_code",),
)

ITEM = TableContract(
    "item",
    (
        Column("item_code", STR, "Item code (PK)"),
        Column("item_description", STR, "Item description"),
        Column("item_stock", INT, "Items in stock"),
        Column("cc_code", STR, "Cost centre supplying the item (FK)"),
    ),
    primary_key=("item_code",),
    foreign_keys=(("cc_code", "costcentre", "cc_code"),),
    parents=("costcentre",),
)

ITEM_TREATMENT = TableContract(
    "item_treatment",
    (
        Column("adprc_no", LONG, "Admission procedure identifier (PK, FK)"),
        Column("item_code", STR, "Item code (PK, FK)"),
        Column("it_qty_used", INT, "Quantity of the item used"),
    ),
    primary_key=("adprc_no", "item_code"),
    foreign_keys=(("adprc_no", "adm_prc", "adprc_no"), ("item_code", "item", "item_code")),
    parents=("adm_prc", "item"),
)

ITEM_USE_PRICE = TableContract(
    "item_use_price",
    (
        Column("adprc_no", LONG, "Admission procedure identifier (FK)"),
        Column("item_code", STR, "Item code (FK)"),
        Column("unit_price", T.DecimalType(9, 4), "Price of one unit of the item in this charge"),
    ),
    primary_key=("adprc_no", "item_code"),
    foreign_keys=(("adprc_no", "adm_prc", "adprc_no"), ("item_code", "item", "item_code")),
    parents=("adm_prc", "item"),
)

WARD = TableContract(
    "ward",
    (
        Column("ward_id", LONG, "Ward identifier (PK)"),
        Column("ward_name", STR, "Ward name"),
        Column("ward_beds", INT, "Beds the ward is meant to hold"),
    ),
    primary_key=("ward_id",),
)

BED_STAY = TableContract(
    "bed_stay",
    (
        Column("adm_no", LONG, "Admission number (FK)"),
        Column("ward_id", LONG, "Ward identifier (FK)"),
        Column("bed_no", INT, "Bed within the ward"),
        Column("entered_at", NTZ, "When the patient took the bed"),
        Column("left_at", NTZ, "When the patient left it; null while occupied"),
    ),
    primary_key=("adm_no", "entered_at"),
    foreign_keys=(("adm_no", "admission", "adm_no"), ("ward_id", "ward", "ward_id")),
    parents=("admission", "ward"),
)

CHARGE_FEED = TableContract(
    "charge_feed",
    (
        Column("feed_seq", LONG, "Feed position"),
        Column("received_at", NTZ, "Arrival time"),
        Column("action", STR, "INSERT or UPDATE, as delivered"),
        Column("adprc_no", LONG, "Charge number"),
        Column("adprc_date_time", STR, "Charge time as delivered text"),
        Column("adprc_pat_cost", T.DecimalType(12, 3), "Patient cost as delivered"),
        Column("adprc_items_cost", T.DecimalType(12, 3), "Items cost as delivered"),
        Column("adm_no", LONG, "Admission number"),
        Column("proc_code", LONG, "Procedure code"),
    ),
    primary_key=("feed_seq",),
)

DISCHARGE_FEED = TableContract(
    "discharge_feed",
    (
        Column("feed_seq", LONG, "Feed position"),
        Column("received_at", NTZ, "Arrival time"),
        Column("adm_no", LONG, "Admission number"),
        Column("adm_discharge", NTZ, "New discharge time; null clears it"),
    ),
    primary_key=("feed_seq",),
)

CONTRACTS: dict[str, TableContract] = {
    c.name: c
    for c in (
        ADMISSION, ADM_PRC, PROC_CATALOG, PATIENT, DOCTOR, SPECIALITY,
        DOCTOR_SPECIALITY, ITEM, COSTCENTRE, ITEM_TREATMENT, ITEM_USE_PRICE, WARD, BED_STAY, CHARGE_FEED, DISCHARGE_FEED,
    )
}

# Stored hospital tables, parents before children.
HOSPITAL_TABLES: tuple[str, ...] = (
    "speciality", "costcentre", "proc_catalog", "patient", "doctor",
    "doctor_speciality", "item", "admission", "adm_prc", "item_treatment",
)


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def month_number(time: SqlColumn) -> SqlColumn:
    """A time's month as a whole number: 202109 for September 2021."""
    return F.year(time) * 100 + F.month(time)


def read_table(spark: SparkSession, location: str, name: str, start: datetime | None = None, end: datetime | None = None) -> DataFrame:
    """Every row and column of a named table, with its declared schema.

    Of a table stored by month, ``start`` and ``end`` leave only the folders of these months and those between
    to be read; of any other table, all rows.  Rows without a time are left out with the other months."""
    contract = CONTRACTS.get(name)
    if contract is None:
        return spark.read.parquet(table_path(location, name))
    rows = spark.read.schema(contract.schema).parquet(table_path(location, name))
    if MONTH in rows.columns:
        if start is not None:
            rows = rows.where(F.col(MONTH) >= start.year * 100 + start.month)
        if end is not None:
            rows = rows.where(F.col(MONTH) <= end.year * 100 + end.month)
        rows = rows.select(*contract.column_names)
    return rows


class Tables:
    """Lazy access to the tables of one location: ``Tables(spark, loc).admission``."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.location, name)

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.location, name)
