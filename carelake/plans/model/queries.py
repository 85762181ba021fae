"""Entry points that select cohorts and build or maintain model tables from a landing folder."""

from pyspark.sql import DataFrame, SparkSession

from carelake.operators.joins import lookup
from carelake.operators.numbering import number_rows
from carelake.plans.model import build, cohort, deletion, rekeying, rolling, supplements
from carelake.plans.model.cohort import Sample
from carelake.plans.model.study import open_study
from carelake.session import run_concurrently
from carelake.sources.landing import LandingZone
from carelake.sources.layers import Layer
from carelake.window import PREVIOUS_WINDOW, STUDY_WINDOW, StudyWindow


def select_cohort(
    spark: SparkSession, folder: str, window: StudyWindow = STUDY_WINDOW
) -> DataFrame:
    """Return patients with an encounter in the window, flagging whether each has a record."""
    landing = LandingZone(spark, folder)
    encounters = cohort.filter_encounters_to_window(landing.timed_encounters(), window)
    return cohort.get_cohort_members(encounters, landing.staged["patients"])


def sample_cohort(
    spark: SparkSession, folder: str, sample: Sample = Sample()
) -> DataFrame:
    """Return all encounters in the study window for a reproducible sample of patients."""
    encounters = LandingZone(spark, folder).timed_encounters()
    return (
        cohort.get_cohort_encounters(encounters, STUDY_WINDOW, sample)
        .select("id", "patient", "start_time")
        .distinct()
        .toDF("encounter_source_id", "patient_source_id", "start_time")
    )


def assign_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Assign consecutive keys to patients and encounters in source id order, then join them."""
    study = open_study(spark, folder)
    patients = study.select("patients", "patient_id").toDF("patient_source_id")
    encounters = study.select("encounters", "encounter_id", "patient_id").toDF(
        "encounter_source_id", "patient_source_id"
    )
    keyed_tables = run_concurrently(
        spark,
        {
            "patients": lambda: number_rows(
                patients, ["patient_source_id"], "patient_id"
            ),
            "visits": lambda: number_rows(
                encounters, ["encounter_source_id"], "encounter_id"
            ),
        },
    )
    return lookup(
        keyed_tables["visits"], keyed_tables["patients"], "patient_source_id"
    ).select("encounter_id", "encounter_source_id", "patient_id", "patient_source_id")


def build_relational_model(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the ten-table model and return loaded and rejected row counts per table."""
    model = build.publish_model(
        open_study(spark, folder), Layer.scratch(spark, "model")
    )
    return build.build_load_summary(model)


def build_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Build the table of patients who have a patient record and an encounter in the window."""
    return _materialize_table(spark, folder, "patients")


def build_organizations(spark: SparkSession, folder: str) -> DataFrame:
    """Build the table of named organizations referenced by encounters in the window."""
    return _materialize_table(spark, folder, "organizations")


def build_payers(spark: SparkSession, folder: str) -> DataFrame:
    """Build the table of all payers that have a name."""
    return _materialize_table(spark, folder, "payers")


def build_providers(spark: SparkSession, folder: str) -> DataFrame:
    """Build the table of providers seen in the window, with organization and speciality group."""
    return _materialize_table(spark, folder, "providers").select(
        "provider_id",
        "provider_source_id",
        "org_source_id",
        "provider_name",
        "specialty",
        "speciality_group",
    )


def build_encounters(spark: SparkSession, folder: str) -> DataFrame:
    """Build the encounters table with parent source ids and department group.

    Encounters that stop before they start are quarantined.
    """
    return _materialize_table(spark, folder, "encounters").select(
        "encounter_id",
        "encounter_source_id",
        "patient_source_id",
        "org_source_id",
        "provider_source_id",
        "payer_source_id",
        "encounterclass",
        "dept_group",
        "start_time",
        "stop_time",
        "total_claim_cost",
    )


def derive_appointments(spark: SparkSession, folder: str) -> DataFrame:
    """Build the table of completed appointments, validating duration and status."""
    appointments = _materialize_table(spark, folder, "appointments")
    return appointments.drop("code", "description", "reason_code", "reason_description")


def build_conditions(spark: SparkSession, folder: str) -> DataFrame:
    """Build the patients' full diagnosis history, linked to encounters where available."""
    return _materialize_table(spark, folder, "conditions")


def build_procedures(spark: SparkSession, folder: str) -> DataFrame:
    """Build the patients' full procedure history, linked to encounters where available."""
    return _materialize_table(spark, folder, "procedures")


def build_medications(spark: SparkSession, folder: str) -> DataFrame:
    """Build the patients' full medication history, quarantining rows with an unknown payer."""
    return _materialize_table(spark, folder, "medications")


def build_payer_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Build the table of the patients' coverage periods with known payers."""
    return _materialize_table(spark, folder, "payer_transitions")


def cascade_delete(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the delete requests to the model and return the deletion summary per table."""
    model_folder = build.write_model_from_landing(spark, folder)
    model = deletion.delete_records(
        spark, model_folder, LandingZone(spark, folder).requests()
    )
    return model[deletion.DELETION_SUMMARY]


def cascade_rekey(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the id changes to the model and count the rows affected by each one."""
    model_folder = build.write_model_from_landing(spark, folder)
    model = rekeying.rekey_records(
        spark, model_folder, LandingZone(spark, folder).requests()
    )
    return rekeying.summarize_rekey_impact(model)


def roll_model_forward(spark: SparkSession, folder: str) -> DataFrame:
    """Update the previous window's model to the current window and return the full change log."""
    model_layer = Layer(
        spark, build.write_model_from_landing(spark, folder, window=PREVIOUS_WINDOW)
    )
    return rolling.update_model(model_layer, open_study(spark, folder))[
        rolling.CHANGE_LOG
    ]


def link_clinical_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Link the six supplementary extracts to patients and encounters and return their union."""
    model_folder = build.write_model_from_landing(
        spark, folder, ["patients", "encounters"]
    )
    model = Layer(spark, model_folder).current()
    staged = LandingZone(spark, folder).staged
    layer = Layer.scratch(spark, "supplements")
    return supplements.union_supplement_records(
        supplements.publish_supplements(staged, model, layer), model
    )


def resolve_id_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each changed patient id to its final id, following chains of any length."""
    return rekeying.resolve_final_ids(LandingZone(spark, folder).requests())


def _materialize_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return build.publish_table(
        open_study(spark, folder), name, Layer.scratch(spark, name)
    )[name]
