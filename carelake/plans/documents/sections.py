"""Build patient document sections from model columns. Null amounts default to zero."""

from collections.abc import Callable, Collection, Mapping
from datetime import date
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, isnull, lit, size

from carelake.functions.numbers import null_to_zero
from carelake.functions.records import record
from carelake.functions.times import timestamp_literal, years_between
from carelake.operators.joins import lookup
from carelake.plans.model.schema import TABLES, Model
from carelake.plans.model.study import MODEL_COLUMN_RENAMES
from carelake.sources.extracts import FOREIGN_KEY_FIELDS

# Patient columns read by ``demographics``. Personal ID numbers are excluded from documents.
DEMOGRAPHIC_COLUMNS = (
    "first_name",
    "last_name",
    "prefix",
    "suffix",
    "birthdate",
    "gender",
    "race",
    "ethnicity",
    "marital",
    "address",
    "city",
    "state",
    "zip",
    "lat",
    "lon",
)

# Maps each field path in a visit entry to its source column.
VISIT_FIELDS = {
    "encounter_id": "encounter_source_id",
    "date.start": "start_time",
    "date.end": "stop_time",
    "type": "description",
    "class": "encounterclass",
    "clinical.reason_code": "reason_code",
    "clinical.reason_description": "reason_description",
    "providers.organization": "org_name",
    "providers.provider": "provider_name",
    "providers.specialty": "specialty",
    "financial.base_cost": "base_encounter_cost",
    "financial.total_claim_cost": "total_claim_cost",
    "financial.payer_coverage": "payer_coverage",
    "financial.payer": "payer_name",
}
VISIT_AMOUNT_COLUMNS = ("base_encounter_cost", "total_claim_cost", "payer_coverage")
DIMENSION_COLUMNS = {
    "organizations": ("org_name",),
    "providers": ("provider_name", "specialty"),
    "payers": ("payer_name",),
}
CLAIM_COST_PATH = "financial.total_claim_cost"


@cache
def age_on(as_of: date) -> Column:
    """Return the patient's age in whole years on ``as_of``, ignoring any death date."""
    return years_between(col("birthdate"), timestamp_literal(as_of))


@cache
def demographics(as_of: date) -> Column:
    """Build the demographics struct, including the patient's name and location."""
    return record(
        name=record(
            first="first_name", last="last_name", prefix="prefix", suffix="suffix"
        ),
        birthdate="birthdate",
        age=age_on(as_of),
        gender="gender",
        race="race",
        ethnicity="ethnicity",
        marital_status="marital",
        location=record(
            "address", "city", "state", "zip", coordinates=record("lat", "lon")
        ),
    )


def encounter_entries(
    model: Model, fields: Collection[str] = VISIT_FIELDS
) -> DataFrame:
    """Build visit entries with ``fields``, always including the start time and claim cost.

    Only the dimension tables needed for these fields are joined.
    """
    fields = {*fields, "date.start", CLAIM_COST_PATH}
    selected = {
        field: column for field, column in VISIT_FIELDS.items() if field in fields
    }
    dimensions = {
        table: required_cols
        for table, columns in DIMENSION_COLUMNS.items()
        if (
            required_cols := [
                column for column in columns if column in selected.values()
            ]
        )
    }
    dimension_cols = {
        column for required_cols in dimensions.values() for column in required_cols
    }
    fact_cols = (column for column in selected.values() if column not in dimension_cols)
    join_keys = {table: TABLES[table].key for table in dimensions}
    visits = model.select(
        "encounters", "patient_id", *join_keys.values(), *fact_cols, any_patient=True
    )
    for table, join_key in join_keys.items():
        visits = lookup(
            visits, model.select(table, join_key, *dimensions[table]), join_key
        )
    values = {
        field: null_to_zero(column) if column in VISIT_AMOUNT_COLUMNS else col(column)
        for field, column in selected.items()
    }
    return _entries(visits, "start_time", _build_nested_struct(values))


def required_staging_columns(fields: Collection[str]) -> set[str]:
    """Return the encounter extract columns that ``encounter_entries`` needs for ``fields``."""
    staging_names = {
        "encounter_source_id": "id",
        **{name: column for column, name in MODEL_COLUMN_RENAMES.items()},
        **{
            name: FOREIGN_KEY_FIELDS[table]
            for table, names in DIMENSION_COLUMNS.items()
            for name in names
        },
    }
    return {
        staging_names.get(VISIT_FIELDS[field], VISIT_FIELDS[field])
        for field in (*fields, CLAIM_COST_PATH)
    }


def condition_entries(model: Model) -> DataFrame:
    """Build lifetime condition entries. A condition is active if its stop time is null."""
    timeline = record(
        start="start_time", end="stop_time", is_active=isnull("stop_time")
    )
    entry = record("description", "code", timeline=timeline)
    return _entries(model.select("conditions", any_patient=True), "start_time", entry)


def procedure_entries(model: Model) -> DataFrame:
    """Build lifetime procedure entries."""
    entry = record(
        "description", "code", date="procedure_date", cost=null_to_zero("base_cost")
    )
    return _entries(
        model.select("procedures", any_patient=True), "procedure_date", entry
    )


def medication_entries(model: Model) -> DataFrame:
    """Build lifetime medication entries."""
    entry = record(
        "description",
        timeline=record(start="start_time", end="stop_time"),
        cost=record(base=null_to_zero("base_cost"), total=null_to_zero("total_cost")),
    )
    return _entries(model.select("medications", any_patient=True), "start_time", entry)


# Maps each list in a document to the function that builds its entries.
LIST_BUILDERS: dict[str, Callable[[Model], DataFrame]] = {
    "encounters": encounter_entries,
    "conditions": condition_entries,
    "procedures": procedure_entries,
    "medications": medication_entries,
}


def history_totals(lists: Collection[str]) -> dict[str, Column]:
    """Return per-page subtotal expressions for ``lists``, which add up to the patient's totals."""
    totals = {f"total_{name}": size(name).cast("bigint") for name in lists}
    if "encounters" in lists:
        totals["calculated_costs"] = aggregate(
            f"encounters.{CLAIM_COST_PATH}",
            lit(0).cast("decimal(24,2)"),
            lambda acc, cost: (acc + cost).cast("decimal(24,2)"),
        )
    return totals


def clinical_summary(lists: Collection[str]) -> Column:
    """Build a struct of lifetime amounts, ``history_totals`` and this row's active conditions."""
    active_fields = {}
    amount_cols = ["total_expenses", "total_coverage"]
    if "conditions" in lists:
        active_entries = F.filter(
            "conditions", lambda entry: entry["timeline"]["is_active"]
        )
        active_fields["active_conditions"] = active_entries["description"]
    if "encounters" in lists:
        amount_cols.append("calculated_costs")
    count_cols = (f"total_{name}" for name in lists)
    return record(*count_cols, **active_fields, healthcare_metrics=record(*amount_cols))


def _build_nested_struct(values: Mapping[str, Column]) -> Column:
    """Build a struct from dotted paths, where ``a.b`` becomes field ``b`` of inner struct ``a``."""
    groups: dict[str, dict[str, Column]] = {}
    for path, value in values.items():
        outer, _, inner = path.partition(".")
        groups.setdefault(outer, {})[inner] = value
    return record(
        **{
            name: group[""] if "" in group else record(**group)
            for name, group in groups.items()
        }
    )


def _entries(df: DataFrame, time_col: str, entry: Column) -> DataFrame:
    return df.select("patient_id", col(time_col).alias("at"), entry.alias("entry"))
