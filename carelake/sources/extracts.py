"""Schemas of the fifteen extracts: their fields in file order and their staging conversions."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructField, StructType

from carelake.functions import parsing, text
from carelake.functions.records import alias_columns


@dataclass(frozen=True)
class FieldType:
    """The staging conversion for a raw string field. Only ``typed`` fields can fail to parse."""

    convert: Callable[[Column], Column]
    typed: bool = False


def decimal(precision: int, scale: int) -> FieldType:
    """Return a decimal field type with the given precision and scale."""
    return FieldType(
        partial(parsing.parse_decimal, precision=precision, scale=scale), typed=True
    )


TEXT = FieldType(text.blank_to_null)
PROPER_CASE = FieldType(text.proper_case)
LABEL = FieldType(text.clean_label)
PATIENT_NAME = FieldType(text.clean_patient_name)
PROVIDER_NAME = FieldType(text.clean_provider_name)
FACILITY_NAME = FieldType(text.clean_facility_name)
PAYER_NAME = FieldType(text.clean_payer_name)
PHONE = FieldType(text.format_phone)
TIME = FieldType(parsing.parse_time, typed=True)
DATE = FieldType(parsing.parse_date, typed=True)
INT = FieldType(partial(parsing.parse_whole_number, sql_type="int"), typed=True)
BIGINT = FieldType(partial(parsing.parse_whole_number, sql_type="bigint"), typed=True)
MONEY = decimal(14, 2)
LARGE_MONEY = decimal(16, 2)
COORDINATE = decimal(9, 6)


class ExtractSchema:
    """The fields of one extract, in file order."""

    def __init__(self, **fields: FieldType) -> None:
        self.fields = fields

    @property
    def raw_schema(self) -> StructType:
        """The schema of the raw extract, in which every field is a string."""
        return StructType([StructField(name, StringType()) for name in self.fields])

    def stage(self, raw_df: DataFrame) -> DataFrame:
        """Clean and cast every field, without filtering or deduplicating rows."""
        return raw_df.select(*self._staged_columns)

    @cached_property
    def conversions(self) -> dict[str, Column]:
        """The staging expression for each field, cached because every query uses some of them."""
        return {
            name: field_type.convert(col(name))
            for name, field_type in self.fields.items()
        }

    @cached_property
    def _staged_columns(self) -> list[Column]:
        return alias_columns(**self.conversions)


# Source extracts for the relational model.
MODEL_EXTRACTS = {
    "patients": ExtractSchema(
        id=TEXT,
        birthdate=DATE,
        deathdate=DATE,
        ssn=TEXT,
        drivers=TEXT,
        passport=TEXT,
        prefix=TEXT,
        first_name=PATIENT_NAME,
        last_name=PATIENT_NAME,
        suffix=TEXT,
        maiden=PATIENT_NAME,
        marital=TEXT,
        race=TEXT,
        ethnicity=TEXT,
        gender=TEXT,
        birthplace=TEXT,
        address=TEXT,
        city=TEXT,
        state=TEXT,
        county=TEXT,
        zip=TEXT,
        lat=COORDINATE,
        lon=COORDINATE,
        healthcare_expenses=MONEY,
        healthcare_coverage=MONEY,
    ),
    "organizations": ExtractSchema(
        id=TEXT,
        org_name=FACILITY_NAME,
        address=PROPER_CASE,
        city=PROPER_CASE,
        state=TEXT,
        zip=TEXT,
        lat=COORDINATE,
        lon=COORDINATE,
        phone=PHONE,
        revenue=LARGE_MONEY,
        utilization=decimal(9, 2),
    ),
    "providers": ExtractSchema(
        id=TEXT,
        organization=TEXT,
        provider_name=PROVIDER_NAME,
        gender=TEXT,
        speciality=LABEL,
        address=LABEL,
        city=LABEL,
        state=TEXT,
        zip=TEXT,
        lat=COORDINATE,
        lon=COORDINATE,
        utilization=decimal(6, 2),
    ),
    "payers": ExtractSchema(
        id=TEXT,
        payer_name=PAYER_NAME,
        address=TEXT,
        city=TEXT,
        state_headquartered=TEXT,
        zip=TEXT,
        phone=TEXT,
        amount_covered=LARGE_MONEY,
        amount_uncovered=LARGE_MONEY,
        revenue=LARGE_MONEY,
        covered_encounters=BIGINT,
        uncovered_encounters=BIGINT,
        covered_medications=BIGINT,
        uncovered_medications=BIGINT,
        covered_procedures=BIGINT,
        uncovered_procedures=BIGINT,
        covered_immunizations=BIGINT,
        uncovered_immunizations=BIGINT,
        unique_customers=BIGINT,
        qols_avg=decimal(6, 3),
        member_months=BIGINT,
    ),
    "encounters": ExtractSchema(
        id=TEXT,
        start_time=TIME,
        stop_time=TIME,
        patient=TEXT,
        organization=TEXT,
        provider=TEXT,
        payer=TEXT,
        encounterclass=TEXT,
        code=TEXT,
        description=TEXT,
        base_encounter_cost=MONEY,
        total_claim_cost=MONEY,
        payer_coverage=MONEY,
        reasoncode=TEXT,
        reasondescription=TEXT,
    ),
    "conditions": ExtractSchema(
        start_time=TIME,
        stop_time=TIME,
        patient=TEXT,
        encounter=TEXT,
        code=TEXT,
        description=TEXT,
    ),
    "medications": ExtractSchema(
        start_time=TIME,
        stop_time=TIME,
        patient=TEXT,
        payer=TEXT,
        encounter=TEXT,
        code=TEXT,
        description=TEXT,
        base_cost=MONEY,
        payer_coverage=MONEY,
        dispenses=INT,
        totalcost=MONEY,
        reasoncode=TEXT,
        reasondescription=TEXT,
    ),
    "procedures": ExtractSchema(
        procedure_date=TIME,
        patient=TEXT,
        encounter=TEXT,
        code=TEXT,
        description=TEXT,
        base_cost=MONEY,
        reasoncode=TEXT,
        reasondescription=TEXT,
    ),
    "payer_transitions": ExtractSchema(
        patient=TEXT, start_year=INT, end_year=INT, payer=TEXT, ownership=TEXT
    ),
}

# Extracts that are staged for analysts but not used by the model.
SUPPLEMENTARY_EXTRACTS = {
    "observations": ExtractSchema(
        date=TIME,
        patient=TEXT,
        encounter=TEXT,
        code=TEXT,
        description=TEXT,
        value=TEXT,
        units=TEXT,
        type=TEXT,
    ),
    "immunizations": ExtractSchema(
        date=TIME,
        patient=TEXT,
        encounter=TEXT,
        code=TEXT,
        description=TEXT,
        base_cost=MONEY,
    ),
    "allergies": ExtractSchema(
        start=DATE, stop=DATE, patient=TEXT, encounter=TEXT, code=TEXT, description=TEXT
    ),
    "careplans": ExtractSchema(
        id=TEXT,
        start=TIME,
        stop=TIME,
        patient=TEXT,
        encounter=TEXT,
        code=TEXT,
        description=TEXT,
        reasoncode=TEXT,
        reasondescription=TEXT,
    ),
    "devices": ExtractSchema(
        start=TIME,
        stop=TIME,
        patient=TEXT,
        encounter=TEXT,
        code=TEXT,
        description=TEXT,
        udi=TEXT,
    ),
    "imaging_studies": ExtractSchema(
        id=TEXT,
        date=TIME,
        patient=TEXT,
        encounter=TEXT,
        bodysite_code=TEXT,
        bodysite_description=TEXT,
        modality_code=TEXT,
        modality_description=TEXT,
        sop_code=TEXT,
        sop_description=TEXT,
    ),
}

EXTRACTS = MODEL_EXTRACTS | SUPPLEMENTARY_EXTRACTS

# Maps each referenced extract to the foreign key field that other extracts use for its ids.
FOREIGN_KEY_FIELDS = {
    "patients": "patient",
    "organizations": "organization",
    "providers": "provider",
    "payers": "payer",
    "encounters": "encounter",
}
