"""Export the study as HL7 FHIR R4 resources, with one JSON Lines folder per resource type.

FHIR forbids nulls, empty arrays and empty elements, so the helpers return null for missing data and
the writer omits null fields. Timestamps without a time zone are written as UTC, as in the extracts.
"""

from collections.abc import Callable, Mapping
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    isnotnull,
    isnull,
    lit,
    lower,
    monotonically_increasing_id,
    translate,
    when,
)

from carelake.functions.records import alias_columns, record
from carelake.functions.text import map_values
from carelake.operators.joins import union_all
from carelake.plans.model.build import stored_ids, build_table_with_source_ids
from carelake.plans.model.schema import TABLES
from carelake.plans.model.study import Study
from carelake.session import run_concurrently
from carelake.sources.csv_files import GZIP_OPTIONS
from carelake.sources.layers import Layer, Release

Elements = dict[str, Column | str]

# FHIR code system URIs, and mappings from source genders and encounter classes to FHIR codes.
SNOMED = "http://snomed.info/sct"
RXNORM = "http://www.nlm.nih.gov/research/umls/rxnorm"
TERMINOLOGY = "http://terminology.hl7.org/CodeSystem"
GENDERS = {"m": "male", "male": "male", "f": "female", "female": "female"}
ENCOUNTER_CLASSES = {
    "ambulatory": "AMB",
    "outpatient": "AMB",
    "wellness": "AMB",
    "urgentcare": "AMB",
    "emergency": "EMER",
    "inpatient": "IMP",
    "home": "HH",
    "virtual": "VR",
}


def publish_resources(study: Study, layer: Layer, gzip: bool = False) -> Release:
    """Replace the FHIR export. Every reference resolves to a resource in the same export.

    Each resource repeats its element names and code systems, so ``gzip`` greatly reduces the size.
    """
    study, draft = study.with_stored_cohort(), layer.draft()
    ids = run_concurrently(
        layer.spark,
        {name: partial(stored_ids, study, name) for name in ("patients", "encounters")},
    )
    options = {"ignoreNullFields": "true"} | (GZIP_OPTIONS if gzip else {})

    def write_resources(resource_type: str) -> None:
        table, build_elements = RESOURCES[resource_type]
        if source_id := TABLES[table].source_id:
            id_fields = {"id": source_id, "identifier": array(record(value=source_id))}
        else:
            id_fields = {"id": monotonically_increasing_id().cast("string")}
        columns = alias_columns(
            resourceType=lit(resource_type), **id_fields, **build_elements()
        )
        resources = build_table_with_source_ids(study, table, ids).select(*columns)
        draft.write(resource_type, resources, "json", **options)

    run_concurrently(
        layer.spark, {name: partial(write_resources, name) for name in RESOURCES}
    )
    return draft.publish(window=str(study.window))


def build_resource_index(export: Mapping[str, DataFrame]) -> DataFrame:
    """Flatten each exported resource to one row of IDs, references, code, status and timestamps."""

    def clinical_paths(
        concept: str, encounter: str, status: str, start: str, end: str
    ) -> dict[str, str]:
        return {
            "subject": "subject.reference",
            "encounter": encounter,
            "code": f"{concept}.coding[0].code",
            "display": f"{concept}.text",
            "status": status,
            "start_text": start,
            "end_text": end,
        }

    id_paths = {"source_id": "identifier[0].value"}
    null_expr = "string(NULL)"
    paths = {
        **dict.fromkeys(("Patient", "Organization", "Practitioner"), id_paths),
        "Encounter": id_paths
        | clinical_paths("type[0]", null_expr, "status", "period.start", "period.end"),
        "Condition": clinical_paths(
            "code",
            "encounter.reference",
            "clinicalStatus.coding[0].code",
            "onsetDateTime",
            "abatementDateTime",
        ),
        "Procedure": clinical_paths(
            "code", "encounter.reference", "status", "performedDateTime", null_expr
        ),
        "MedicationStatement": clinical_paths(
            "medicationCodeableConcept",
            "context.reference",
            "status",
            "effectivePeriod.start",
            "effectivePeriod.end",
        ),
    }
    return union_all(
        export[name].select(
            *alias_columns(resource_type="resourceType", resource_id="id", **columns)
        )
        for name, columns in paths.items()
    )


def _patient_elements() -> Elements:
    name = _struct_or_null(
        family="last_name",
        given=_array_or_null("first_name"),
        prefix=_array_or_null("prefix"),
        suffix=_array_or_null("suffix"),
    )
    return {
        "name": _array_or_null(name),
        "gender": _map_gender(),
        "birthDate": col("birthdate").cast("string"),
        "deceasedDateTime": col("deathdate").cast("string"),
        "address": _build_address(),
    }


def _organization_elements() -> Elements:
    phone = when(col("phone") != "", record(system=lit("phone"), value="phone"))
    return {
        "name": "org_name",
        "telecom": _array_or_null(phone),
        "address": _build_address(),
    }


def _practitioner_elements() -> Elements:
    return {
        "name": _array_or_null(_struct_or_null(text="provider_name")),
        "gender": _map_gender(),
        "address": _build_address(),
    }


def _encounter_elements() -> Elements:
    class_code = map_values(lower("encounterclass"), ENCOUNTER_CLASSES)
    system = when(class_code.isNull(), f"{TERMINOLOGY}/v3-NullFlavor").otherwise(
        f"{TERMINOLOGY}/v3-ActCode"
    )
    return {
        "status": _status("in-progress", "finished"),
        "class": record(
            system=system,
            code=coalesce(class_code, lit("UNK")),
            display="encounterclass",
        ),
        "type": _array_or_null(_codeable_concept(SNOMED)),
        "subject": _reference("Patient"),
        "participant": _array_or_null(
            _struct_or_null(individual=_reference("Practitioner"))
        ),
        "period": _period(),
        "reasonCode": _reason_codes(),
        "serviceProvider": _reference("Organization"),
    }


def _condition_elements() -> Elements:
    status = record(
        system=lit(f"{TERMINOLOGY}/condition-clinical"),
        code=_status("active", "resolved"),
    )
    return {
        "clinicalStatus": record(coding=array(status)),
        "code": _codeable_concept(SNOMED),
        "subject": _reference("Patient"),
        "encounter": _reference("Encounter"),
        "onsetDateTime": _format_instant("start_time"),
        "abatementDateTime": _format_instant("stop_time"),
    }


def _procedure_elements() -> Elements:
    return {
        "status": lit("completed"),
        "code": _codeable_concept(SNOMED),
        "subject": _reference("Patient"),
        "encounter": _reference("Encounter"),
        "performedDateTime": _format_instant("procedure_date"),
        "reasonCode": _reason_codes(),
    }


def _medication_statement_elements() -> Elements:
    return {
        "status": _status("active", "completed"),
        "medicationCodeableConcept": _codeable_concept(RXNORM),
        "subject": _reference("Patient"),
        "context": _reference("Encounter"),
        "effectivePeriod": _period(),
        "reasonCode": _reason_codes(),
    }


# Maps each resource type to its model table and the function that builds its elements.
RESOURCES: dict[str, tuple[str, Callable[[], Elements]]] = {
    "Patient": ("patients", _patient_elements),
    "Organization": ("organizations", _organization_elements),
    "Practitioner": ("providers", _practitioner_elements),
    "Encounter": ("encounters", _encounter_elements),
    "Condition": ("conditions", _condition_elements),
    "Procedure": ("procedures", _procedure_elements),
    "MedicationStatement": ("medications", _medication_statement_elements),
}


def _struct_or_null(**fields: Column | str) -> Column:
    return when(reduce(or_, map(isnotnull, fields.values())), record(**fields))


def _array_or_null(element: Column | str) -> Column:
    return when(isnotnull(element), array(element))


def _reference(resource_type: str) -> Column:
    source_id = TABLES[RESOURCES[resource_type][0]].source_id
    return _struct_or_null(reference=concat(lit(f"{resource_type}/"), source_id))


def _codeable_concept(
    system: str, code: str = "code", text: str = "description"
) -> Column:
    coding = _struct_or_null(
        system=when(isnotnull(code), system), code=code, display=text
    )
    return _struct_or_null(coding=_array_or_null(coding), text=text)


def _reason_codes() -> Column:
    return _array_or_null(
        _codeable_concept(SNOMED, "reason_code", "reason_description")
    )


def _status(active_status: str, ended_status: str) -> Column:
    return when(isnull("stop_time"), active_status).otherwise(ended_status)


def _format_instant(time_col: str) -> Column:
    return concat(translate(col(time_col).cast("string"), " ", "T"), lit("Z"))


def _period() -> Column:
    return _struct_or_null(
        start=_format_instant("start_time"), end=_format_instant("stop_time")
    )


def _map_gender() -> Column:
    return coalesce(
        map_values(lower("gender"), GENDERS), when(isnotnull("gender"), "unknown")
    )


def _build_address() -> Column:
    return _array_or_null(
        _struct_or_null(
            line=_array_or_null("address"), city="city", state="state", postalCode="zip"
        )
    )
