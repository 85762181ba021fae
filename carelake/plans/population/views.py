"""Patient, visit and diagnosis views for population reports, backed by either of two sources.

Reports are written once against ``Population``. Jobs use the stored documents; callers without
documents use the study's flat tables, which avoids building nested arrays.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, count, count_if, inline, size

from carelake.functions.numbers import null_to_zero
from carelake.functions.records import alias_columns
from carelake.functions.text import full_name
from carelake.operators.nesting import PAGE_COLUMNS, merge_pages
from carelake.plans.documents.assembly import LIFETIME_METRICS_PATH, patient_name
from carelake.plans.documents.jobs import build_documents_from_landing, read_documents
from carelake.plans.documents.sections import age_on
from carelake.plans.model.study import Study, open_study
from carelake.window import AS_OF

PATIENT_KEY = "patient_source_id"

DescriptionPredicate = Callable[[Column], Column]


class Population(ABC):
    """Interface to three flat tables that share the join key ``patient_source_id``."""

    @abstractmethod
    def patients(
        self, *columns: str, **diagnosis_counts: DescriptionPredicate
    ) -> DataFrame:
        """Return one row per patient with ``patient_source_id``, ``columns`` and diagnosis counts.

        Available columns are ``name``, ``gender``, ``age``, ``total_expenses``,
        ``total_encounters`` and ``total_conditions``. Each keyword argument adds a column counting
        the patient's diagnoses whose description matches the given predicate.
        """

    @abstractmethod
    def visits(self, *columns: str) -> DataFrame:
        """Return one row per visit.

        Available columns are ``patient_source_id``, ``facility``, ``start_time`` and ``claim``.
        """

    @abstractmethod
    def diagnoses(self, *columns: str, any_patient: bool = False) -> DataFrame:
        """Return one row per diagnosis; see ``Model.select`` for ``any_patient``.

        Available columns are ``patient_source_id``, ``description``, ``start_time`` and
        ``stop_time``.
        """


class StudyPopulation(Population):
    """A population backed by a study's tables. Reads and joins only the requested columns."""

    # Source columns in the study for each renamed or derived output column.
    _SOURCES = {
        PATIENT_KEY: ("patient_id",),
        "name": ("first_name", "last_name"),
        "age": ("birthdate",),
        "total_expenses": ("healthcare_expenses",),
        "total_encounters": (),
        "total_conditions": (),
        "facility": (),
        "claim": ("total_claim_cost",),
    }

    def __init__(self, study: Study, as_of: date = AS_OF) -> None:
        self.study = study
        self.as_of = as_of

    def patients(
        self, *columns: str, **diagnosis_counts: DescriptionPredicate
    ) -> DataFrame:
        if "total_encounters" in columns:
            df = self.study.patients_with_visit_counts(*self._sources(columns))
        else:
            df = self.study.select("patients", "patient_id", *self._sources(columns))

        description = col("description")
        counts = {
            name: count_if(predicate(description))
            for name, predicate in diagnosis_counts.items()
        }
        if "total_conditions" in columns:
            counts["total_conditions"] = count("*")
        if counts:
            diagnoses = self.study.select("conditions", any_patient=True).groupBy(
                "patient_id"
            )
            df = df.join(diagnoses.agg(*alias_columns(**counts)), "patient_id", "left")
            df = df.fillna(0, list(counts))
        return df.select(*map(self._column, (PATIENT_KEY, *columns)), *diagnosis_counts)

    def visits(self, *columns: str) -> DataFrame:
        if "facility" in columns:
            df = self.study.facility_visits(*self._sources(columns))
        else:
            df = self.study.select("encounters", *self._sources(columns))
        return df.select(*map(self._column, columns))

    def diagnoses(self, *columns: str, any_patient: bool = False) -> DataFrame:
        df = self.study.select("conditions", any_patient=any_patient)
        return df.select(*map(self._column, columns))

    def _sources(self, columns: tuple[str, ...]) -> list[str]:
        return [
            source for name in columns for source in self._SOURCES.get(name, (name,))
        ]

    def _column(self, name: str) -> Column:
        match name:
            case "name":
                value = full_name(col("first_name"), col("last_name"))
            case "age":
                value = age_on(self.as_of)
            case "total_expenses" | "claim":
                value = null_to_zero(*self._SOURCES[name])
            case "patient_source_id":
                value = col("patient_id")
            case _:
                return col(name)
        return value.alias(name)


class DocumentPopulation(Population):
    """A population backed by document pages. Per-patient metrics need no join or shuffle."""

    _PATIENT_FIELDS = {
        PATIENT_KEY: "_id",
        "gender": "demographics.gender",
        "age": "demographics.age",
        "total_expenses": f"{LIFETIME_METRICS_PATH}.total_expenses",
        "total_encounters": "clinical_summary.total_encounters",
        "total_conditions": "clinical_summary.total_conditions",
    }
    VISIT_FIELDS = {
        "facility": "encounters.providers.organization",
        "start_time": "encounters.date.start",
        "claim": "encounters.financial.total_claim_cost",
    }
    _DIAGNOSIS_FIELDS = {
        "description": "conditions.description",
        "start_time": "conditions.timeline.start",
        "stop_time": "conditions.timeline.end",
    }

    def __init__(self, pages: DataFrame) -> None:
        self.pages = pages

    def patients(
        self, *columns: str, **diagnosis_counts: DescriptionPredicate
    ) -> DataFrame:
        fields = self._PATIENT_FIELDS | {"name": patient_name()}
        match_counts = {
            name: size(F.filter("conditions.description", predicate)).cast("bigint")
            for name, predicate in diagnosis_counts.items()
        }
        per_page = self.pages.select(
            *alias_columns(
                **{name: fields[name] for name in (PATIENT_KEY, *columns)},
                **match_counts,
            ),
            *PAGE_COLUMNS,
        )
        return merge_pages(per_page, sums=list(match_counts))

    def visits(self, *columns: str) -> DataFrame:
        return self._entries(self.VISIT_FIELDS, columns)

    def diagnoses(self, *columns: str, any_patient: bool = False) -> DataFrame:
        return self._entries(self._DIAGNOSIS_FIELDS, columns)

    def _entries(self, fields: dict[str, str], columns: tuple[str, ...]) -> DataFrame:
        # Exploding an array reads every nested field; zipping the selected ones prunes the rest.
        selected_fields = [name for name in fields if name in columns] or list(fields)[
            :1
        ]
        arrays_df = self.pages.select(
            *alias_columns(
                patient_source_id="_id",
                **{name: fields[name] for name in selected_fields},
            )
        )
        return arrays_df.select(
            PATIENT_KEY, inline(arrays_zip(*selected_fields))
        ).select(*columns)


def open_population(spark: SparkSession, landing_folder: str) -> Population:
    """Return the study population, read directly from a landing folder."""
    return StudyPopulation(open_study(spark, landing_folder))


def read_stored_population(spark: SparkSession, document_folder: str) -> Population:
    """Return the population backed by the current document collection."""
    return DocumentPopulation(read_documents(spark, document_folder))


def write_population_documents(spark: SparkSession, landing_folder: str) -> str:
    """Write documents with only the content a population needs, and return their path."""
    fields = [
        path.removeprefix("encounters.")
        for path in DocumentPopulation.VISIT_FIELDS.values()
    ]
    array_columns = ("encounters", "conditions")
    return build_documents_from_landing(
        spark, landing_folder, array_columns, visit_fields=fields
    )
