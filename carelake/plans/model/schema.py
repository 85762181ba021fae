"""Table specs (keys, foreign keys and constraints) and the read interface for the model."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnull

from carelake.functions.clinical import APPOINTMENT_STATUSES
from carelake.operators.joins import lookup
from carelake.sources.extracts import FOREIGN_KEY_FIELDS
from carelake.window import StudyWindow


@dataclass(frozen=True)
class ForeignKey:
    """A column that references the column of the same name in ``parent``.

    If ``required``, a row cannot exist without its parent and deletes cascade to it. Otherwise the
    foreign key is null when the parent is missing.
    """

    column: str
    parent: str
    required: bool = False


@dataclass(frozen=True)
class TableSpec:
    """The keys, constraints and storage layout of a model table.

    ``violations`` maps each rule name to a SQL condition that is true for invalid rows. Files are
    sorted by ``sorted_by``, the column that selective reads filter on, to enable page skipping.
    They are partitioned by the month of the ``monthly_by`` timestamp column.
    """

    key: str
    source_id: str | None = None
    links: tuple[ForeignKey, ...] = ()
    required: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    violations: Mapping[str, str] = field(default_factory=dict)
    sorted_by: str | None = None
    monthly_by: str | None = None

    @property
    def identifiers(self) -> tuple[str, ...]:
        """The columns that each uniquely identify a row."""
        return tuple(filter(None, (self.key, self.source_id, *self.unique)))

    @cached_property
    def content_rules(self) -> dict[str, Column]:
        """Validation rules for a row's own values, as conditions that are true on violation."""
        null_checks = {f"missing_{column}": isnull(column) for column in self.required}
        return null_checks | {
            name: expr(condition) for name, condition in self.violations.items()
        }

    @cached_property
    def row_rules(self) -> dict[str, Column]:
        """The ``content_rules`` plus not-null checks on identifiers and required foreign keys."""
        not_null_columns = (
            *self.identifiers,
            *(fk.column for fk in self.links if fk.required),
        )
        return {
            f"missing_{column}": isnull(column) for column in not_null_columns
        } | self.content_rules


MONTH_COLUMN = "month"

PATIENT_FK = ForeignKey("patient_id", "patients", required=True)
ORGANIZATION_FK = ForeignKey("org_id", "organizations")
PROVIDER_FK = ForeignKey("provider_id", "providers")
ENCOUNTER = ForeignKey("encounter_id", "encounters")

# Listed in dependency order: parent tables come before their children.
TABLES = {
    "patients": TableSpec(
        "patient_id", "patient_source_id", sorted_by="patient_source_id"
    ),
    "organizations": TableSpec("org_id", "org_source_id", required=("org_name",)),
    "payers": TableSpec("payer_id", "payer_source_id", required=("payer_name",)),
    "providers": TableSpec(
        "provider_id", "provider_source_id", links=(ORGANIZATION_FK,)
    ),
    "encounters": TableSpec(
        "encounter_id",
        "encounter_source_id",
        links=(
            PATIENT_FK,
            ORGANIZATION_FK,
            PROVIDER_FK,
            ForeignKey("payer_id", "payers"),
        ),
        required=("start_time",),
        violations={"stop_before_start": "stop_time < start_time"},
        sorted_by="patient_id",
    ),
    "appointments": TableSpec(
        "appointment_id",
        links=(
            PATIENT_FK,
            ForeignKey("encounter_id", "encounters", required=True),
            ORGANIZATION_FK,
            PROVIDER_FK,
        ),
        required=("appointment_datetime", "status"),
        unique=("encounter_id",),
        violations={
            "negative_duration": "duration_minutes < 0",
            "unknown_status": f"status NOT IN {APPOINTMENT_STATUSES}",
        },
        sorted_by="provider_id",
        monthly_by="appointment_datetime",
    ),
    "conditions": TableSpec(
        "condition_id",
        links=(PATIENT_FK, ENCOUNTER),
        required=("code", "description"),
        sorted_by="encounter_id",
    ),
    "procedures": TableSpec(
        "procedure_id",
        links=(PATIENT_FK, ENCOUNTER),
        required=("code", "description"),
        sorted_by="encounter_id",
    ),
    "medications": TableSpec(
        "medication_id",
        links=(PATIENT_FK, ENCOUNTER, ForeignKey("payer_source_id", "payers")),
        required=("code", "description"),
        sorted_by="encounter_id",
    ),
    "payer_transitions": TableSpec(
        "transition_id",
        links=(PATIENT_FK, ForeignKey("payer_id", "payers", required=True)),
        sorted_by="patient_id",
    ),
}

# Tables whose size does not grow with the number of patients.
REFERENCE_TABLES = ("organizations", "providers", "payers")

# Maps each entity type allowed in a records office request to its table.
ENTITY_TO_TABLE = {entity: table for table, entity in FOREIGN_KEY_FIELDS.items()}


class Model(ABC):
    """Read interface that reports use for the ten tables, whether stored or derived on the fly.

    Keys are opaque. An optional foreign key may reference a row that does not exist, so reports
    must detect a missing parent with a join rather than a null check on the foreign key.
    """

    @abstractmethod
    def select(self, table: str, *columns: str, any_patient: bool = False) -> DataFrame:
        """Return the given columns of a table, or all columns if none are given.

        Callers that join the result to patients anyway can pass ``any_patient`` to save a join.
        The result may then include rows for patients outside the study.
        """

    def owners(self, table: str) -> DataFrame:
        """Return the ``patient_id`` of each row in a table, possibly with extra rows.

        This gives a cheap upper bound on each patient's history.
        """
        return self.select(table, "patient_id", any_patient=True)

    def appointments_in(self, period: StudyWindow, *columns: str) -> DataFrame:
        """Return ``appointment_datetime`` and the given columns for appointments in ``period``."""
        appointments = self.select("appointments", "appointment_datetime", *columns)
        return appointments.filter(period.covers("appointment_datetime"))

    def facilities(self) -> DataFrame:
        """Map each ``org_id`` to its name as ``facility``; equal names count as one facility."""
        org_names = self.select("organizations", "org_id", "org_name")
        return org_names.withColumnRenamed("org_name", "facility")

    def facility_visits(self, *columns: str) -> DataFrame:
        """Return the given encounter columns and a nullable ``facility`` column."""
        encounters = self.select("encounters", "org_id", *columns)
        return lookup(encounters, self.facilities(), "org_id").drop("org_id")


class StoredModel(Model):
    """A model backed by persisted tables with surrogate keys."""

    def __init__(self, tables: Mapping[str, DataFrame]) -> None:
        self.tables = tables

    def select(self, table: str, *columns: str, any_patient: bool = False) -> DataFrame:
        return self.tables[table].selectExpr(*columns or "*")

    def appointments_in(self, period: StudyWindow, *columns: str) -> DataFrame:
        partition_filter = col(MONTH_COLUMN).between(
            period.start.isoformat()[:7], period.end.isoformat()[:7]
        )
        return (
            super()
            .appointments_in(period, MONTH_COLUMN, *columns)
            .filter(partition_filter)
            .drop(MONTH_COLUMN)
        )
