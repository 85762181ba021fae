"""Link the supplementary extracts, such as observations and allergies, to a stored model."""

from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from carelake.functions.records import alias_columns
from carelake.operators.checks import first_violated_rule
from carelake.operators.joins import keep_matching, lookup, lookup_optional, union_all
from carelake.operators.numbering import with_unique_key
from carelake.plans.model.build import (
    QUARANTINE,
    to_quarantine_records,
    apply_storage_layout,
    resolve_foreign_key,
)
from carelake.plans.model.schema import ENCOUNTER, PATIENT_FK, TABLES, TableSpec
from carelake.session import run_concurrently, scratch_table
from carelake.sources.layers import Layer, Release

KEY_COLUMN = "record_id"


class SupplementSpec(NamedTuple):
    """The names of an extract's staged start, stop, code and description columns."""

    start: str
    stop: str | None = None
    code: str = "code"
    description: str = "description"

    @property
    def table(self) -> TableSpec:
        """The table spec with the extract's key, foreign keys and validation rules."""
        required_columns = (self.code, self.description)
        return TableSpec(
            KEY_COLUMN,
            links=(PATIENT_FK, ENCOUNTER),
            required=required_columns,
            sorted_by="patient_id",
        )


SUPPLEMENTS = {
    "observations": SupplementSpec("date"),
    "immunizations": SupplementSpec("date"),
    "allergies": SupplementSpec("start", "stop"),
    "careplans": SupplementSpec("start", "stop"),
    "devices": SupplementSpec("start", "stop"),
    "imaging_studies": SupplementSpec(
        "date", None, "modality_code", "modality_description"
    ),
}


def publish_supplements(
    staged: Mapping[str, DataFrame], model: Release, layer: Layer
) -> Release:
    """Overwrite the six tables with all records for the model's patients, regardless of date.

    Records missing a code or description are quarantined. Foreign keys reference this release of
    the model, so the tables must be republished after the model is rebuilt or has rows deleted.
    """
    draft = layer.draft()
    patients = model["patients"].selectExpr("patient_source_id AS patient_id")

    def write_supplement(name: str) -> DataFrame:
        spec = SUPPLEMENTS[name].table
        df = staged[name].withColumnsRenamed(
            {"patient": "patient_id", "encounter": "encounter_id"}
        )
        flagged_df = scratch_table(
            df.withColumn("broken_rule", first_violated_rule(spec.content_rules))
        )
        valid_df = flagged_df.filter("broken_rule IS NULL").drop("broken_rule")
        for fk in spec.links:
            valid_df = resolve_foreign_key(valid_df, fk, model[fk.parent])
        draft.write(
            name, with_unique_key(apply_storage_layout(valid_df, spec), KEY_COLUMN)
        )
        rejected_df = keep_matching(
            flagged_df.filter("broken_rule IS NOT NULL"), patients, "patient_id"
        )
        return to_quarantine_records(rejected_df, name, spec)

    rejected_by_table = run_concurrently(
        layer.spark, {name: partial(write_supplement, name) for name in SUPPLEMENTS}
    )
    draft.write(QUARANTINE, union_all(rejected_by_table.values()))
    return draft.publish(model=model.layer.folder, model_release=model.number)


def union_supplement_records(
    tables: Mapping[str, DataFrame], model: Mapping[str, DataFrame]
) -> DataFrame:
    """Union the six tables into a common schema with patient and encounter source ids."""
    records = union_all(
        tables[name].select(
            KEY_COLUMN,
            "patient_id",
            "encounter_id",
            *alias_columns(
                table_name=lit(name),
                start_time=f"CAST(`{spec.start}` AS timestamp_ntz)",
                stop_time=f"CAST({spec.stop or 'NULL'} AS timestamp_ntz)",
                code=spec.code,
                description=spec.description,
            ),
        )
        for name, spec in SUPPLEMENTS.items()
    )
    patients, encounters = (
        model[name].select(*TABLES[name].identifiers)
        for name in ("patients", "encounters")
    )
    return lookup_optional(
        lookup(records, patients, "patient_id"), encounters, "encounter_id"
    ).select(
        "table_name",
        KEY_COLUMN,
        "patient_source_id",
        "encounter_source_id",
        "start_time",
        "stop_time",
        "code",
        "description",
    )
