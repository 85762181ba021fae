"""Filter staged rows into model tables, as lazy views that read only the requested columns."""

from collections import ChainMap
from collections.abc import Mapping, Sequence
from functools import cache, cached_property
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, expr, isnull, lit, when

from carelake.functions.clinical import department_group, speciality_group
from carelake.functions.records import alias_columns
from carelake.operators.checks import first_violated_rule
from carelake.operators.copies import deduplicate_and_materialize
from carelake.operators.joins import keep_matching, lookup, disable_broadcast
from carelake.plans.model.appointments import derive_appointments
from carelake.plans.model.cohort import Sample, get_cohort_encounters
from carelake.plans.model.schema import REFERENCE_TABLES, PATIENT_FK, TABLES, Model
from carelake.session import scratch_table
from carelake.sources.extracts import EXTRACTS, FOREIGN_KEY_FIELDS
from carelake.sources.landing import LandingZone
from carelake.window import STUDY_WINDOW, StudyWindow

# Maps staged column names to model column names where they differ.
MODEL_COLUMN_RENAMES = {
    "speciality": "specialty",
    "totalcost": "total_cost",
    "reasoncode": "reason_code",
    "reasondescription": "reason_description",
}


class Study(Model):
    """The model for a window, derived on the fly from staged tables and keyed by source ids.

    Organizations and providers are not filtered to the cohort; use ``in_use`` for that. Reports
    only access them through joins from encounters, so they can skip the cost of that filter.
    """

    def __init__(
        self,
        staged: Mapping[str, DataFrame],
        window: StudyWindow = STUDY_WINDOW,
        sample: Sample | None = None,
    ) -> None:
        self.staged = staged
        self.window = window
        self.kept_encounters = get_cohort_encounters(
            staged["encounters"], window, sample
        )
        self._candidate_views: dict[str, DataFrame] = {}
        self._free_of_copies: tuple[str, ...] = ()
        self._stored_names: dict[str, DataFrame] = {}

    def with_stored_encounters(self, *columns: str) -> Self:
        """Return a copy of the study with its cohort encounters materialized for repeated use.

        Encounters are parsed and filtered in one pass, then deduplicated and stored. If staged
        ``columns`` are given, all others except the id, patient and timestamps are set to null.
        """
        encounters = self.kept_encounters
        required_columns = {
            "id",
            "patient",
            "start_time",
            "stop_time",
            *(columns or encounters.columns),
        }
        selected_columns = [
            column for column in encounters.columns if column in required_columns
        ]
        materialized_df = deduplicate_and_materialize(
            encounters.select(*selected_columns), "id"
        )
        null_columns = {
            field.name: lit(None).cast(field.dataType)
            for field in encounters.drop(*selected_columns).schema
        }
        study = type(self)(
            ChainMap(
                {"encounters": materialized_df.withColumns(null_columns)}, self.staged
            ),
            self.window,
        )
        study._free_of_copies = ("encounters", "appointments")
        return study

    def with_stored_cohort(self) -> Self:
        """Return a copy of the study with encounters, patients and cohort ids materialized.

        Use this for jobs that read many tables.
        """
        study = self.with_stored_encounters()
        patients = deduplicate_and_materialize(self.staged["patients"], "id")
        study.staged = ChainMap({"patients": patients}, study.staged)
        study._free_of_copies += ("patients",)
        study._stored_names = {"patients": scratch_table(study._names("patients"))}
        return study

    def select(self, table: str, *columns: str, any_patient: bool = False) -> DataFrame:
        df = self._accepted(table)
        selected_columns = columns or [
            column for column in df.columns if column != "broken_rule"
        ]
        df = self._without_copies(table, df, selected_columns)
        return (df if any_patient else self._enrolled(table, df)).selectExpr(
            *selected_columns
        )

    def owners(self, table: str) -> DataFrame:
        return self.staged[table].selectExpr("patient AS patient_id")

    def screened(self, table: str) -> DataFrame:
        """Return a table's candidate rows with ``broken_rule``, which is null for valid rows."""
        df = self._candidates(table)
        deduplicated_df = self._without_copies(table, df, df.columns)
        return self._enrolled(table, deduplicated_df).selectExpr(*df.columns)

    def in_use(self, table: str, df: DataFrame) -> DataFrame:
        """Filter organizations or providers to those referenced by a cohort encounter."""
        return self._named(table, df) if table in ("organizations", "providers") else df

    def patients_with_visit_counts(self, *columns: str) -> DataFrame:
        """Return the given patient columns and each patient's ``total_encounters``.

        A single pass over the encounters both counts them and determines cohort membership.
        """
        encounters = self._without_copies(
            "encounters", self._candidates("encounters"), ["broken_rule"]
        )
        encounter_count = count_if(isnull("broken_rule")).alias("total_encounters")
        patients = self.select("patients", "patient_id", *columns, any_patient=True)
        return patients.join(
            encounters.groupBy("patient_id").agg(encounter_count), "patient_id"
        )

    def _without_copies(
        self, name: str, df: DataFrame, columns: Sequence[str]
    ) -> DataFrame:
        """Deduplicate to one row per id, keeping at least ``columns`` and any ``patient_id``.

        Tables without an id are returned unchanged. This runs before any join so that duplicates
        are removed before the shuffle. A join would send them all to one task, and they compress
        too well for adaptive query execution to detect the skew.
        """
        spec = TABLES[name]
        id_columns = spec.identifiers if spec.source_id else spec.unique
        if not id_columns or name in self._free_of_copies:
            return df
        key_columns = [id_columns[0]] if set(id_columns).isdisjoint(columns) else []
        if "patient_id" in df.columns:
            key_columns.append("patient_id")
        return df.selectExpr(*dict.fromkeys([*key_columns, *columns])).distinct()

    def _accepted(self, table: str) -> DataFrame:
        if table == "appointments":
            return derive_appointments(self._accepted("encounters"))
        return self._candidates(table).filter("broken_rule IS NULL")

    def _candidates(self, table: str) -> DataFrame:
        """Return staged rows with model column names and a ``broken_rule`` column.

        The result still includes duplicates and rows for patients outside the study.
        """
        if table not in self._candidate_views:
            df = self.kept_encounters if table == "encounters" else self.staged[table]
            if TABLES[table].source_id:
                df = df.filter("id IS NOT NULL")
            self._candidate_views[table] = self._check_payer(
                table, df.select(*_build_model_columns(table))
            )
        return self._candidate_views[table]

    def _check_payer(self, table: str, df: DataFrame) -> DataFrame:
        """Drop payer transitions and flag medications that reference an unknown payer."""
        if table == "payer_transitions":
            matched_df = keep_matching(
                df, self.select("payers", "payer_id"), "payer_id"
            )
            return matched_df.selectExpr(*df.columns)
        if table == "medications":
            payers = self.select("payers", "payer_source_id", "payer_name")
            has_unknown_payer = expr(
                "payer_source_id IS NOT NULL AND payer_name IS NULL"
            )
            violated_rule = coalesce(
                "broken_rule", when(has_unknown_payer, "unknown_payer")
            )
            validated_df = lookup(df, payers, "payer_source_id").withColumn(
                "broken_rule", violated_rule
            )
            return validated_df.selectExpr(*df.columns)
        return df

    def _enrolled(self, table: str, df: DataFrame) -> DataFrame:
        """Keep rows for patients who have both a patient record and a cohort encounter."""
        if table == "patients":
            return self._named(table, df)
        if table in ("encounters", "appointments"):
            return keep_matching(df, disable_broadcast(self._on_record), "patient_id")
        if PATIENT_FK in TABLES[table].links:
            return keep_matching(df, disable_broadcast(self._patient_ids), "patient_id")
        return df

    def _named(self, table: str, df: DataFrame) -> DataFrame:
        join_key = TABLES[table].key
        referenced_ids = self._names(table)
        return keep_matching(
            df,
            (
                referenced_ids
                if table in REFERENCE_TABLES
                else disable_broadcast(referenced_ids)
            ),
            join_key,
        )

    def _names(self, table: str) -> DataFrame:
        """Return the distinct ids of ``table`` referenced by cohort encounters."""
        if table in self._stored_names:
            return self._stored_names[table]
        fk_expr = f"{FOREIGN_KEY_FIELDS[table]} AS {TABLES[table].key}"
        return self.kept_encounters.selectExpr(fk_expr).distinct()

    @cached_property
    def _on_record(self) -> DataFrame:
        return self.staged["patients"].selectExpr("id AS patient_id").distinct()

    @cached_property
    def _patient_ids(self) -> DataFrame:
        return self.select("patients", "patient_id")


def open_study(
    spark: SparkSession, folder: str, window: StudyWindow = STUDY_WINDOW
) -> Study:
    """Create a study for ``window`` that reads directly from a landing folder."""
    landing = LandingZone(spark, folder)
    return Study(
        ChainMap({"encounters": landing.timed_encounters()}, landing.staged), window
    )


@cache
def _build_model_columns(name: str) -> list[Column]:
    """Map staged columns to identifiers, foreign keys, values, groups and ``broken_rule``."""
    spec = TABLES[name]
    columns: dict[str, Column | str] = {}
    if spec.source_id:
        columns |= dict.fromkeys(spec.identifiers, "id")
    columns |= {fk.column: FOREIGN_KEY_FIELDS[fk.parent] for fk in spec.links}
    value_fields = [
        field for field in EXTRACTS[name].fields if field not in columns.values()
    ]
    columns |= {MODEL_COLUMN_RENAMES.get(field, field): field for field in value_fields}
    if name == "providers":
        columns["speciality_group"] = speciality_group(col("speciality"))
    if name == "encounters":
        columns["dept_group"] = department_group(col("encounterclass"))
    return alias_columns(**columns, broken_rule=first_violated_rule(spec.content_rules))
