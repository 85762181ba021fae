"""Build the operational metrics document for a patient document collection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    concat_ws,
    count_if,
    explode,
    inline,
    isnotnull,
    lit,
    substring_index,
)

from carelake.functions.records import alias_columns
from carelake.operators.joins import disable_broadcast
from carelake.operators.ranking import top_k_by_frequency
from carelake.operators.summaries import collect_as_array
from carelake.plans.model.schema import Model, StoredModel
from carelake.plans.operations.stays import facility_stays
from carelake.window import StudyWindow

METRICS_ID = "operational_dashboard"


def top_condition_records(model: Model, k: int = 10) -> DataFrame:
    """Return the ``k`` condition descriptions with the most lifetime diagnosis records."""
    return top_k_by_frequency(
        model.select("conditions", "description"), k, "num_records"
    )


def build_metrics_document(
    model: Model, window: StudyWindow, pages: DataFrame | None = None
) -> DataFrame:
    """Build a single row with migration and error counts, stays per facility and top conditions.

    Patients missing from ``pages`` count as errors. If ``pages`` is None, all count as migrated.
    """
    patients = model.select("patients", "patient_source_id")
    has_document = lit(True)
    if pages is not None:
        document_ids = disable_broadcast(pages.filter(col("page") == 0).select("_id"))
        patients = patients.join(
            document_ids, col("patient_source_id") == col("_id"), "left"
        )
        has_document = isnotnull("_id")
    agg_exprs = alias_columns(
        total_patients_migrated=count_if(has_document),
        total_errors=count_if(~has_document),
        data_timeframe=lit(window.label),
    )
    return _with_reports(patients.agg(*agg_exprs), model)


def compute_collection_metrics(pages: DataFrame) -> DataFrame:
    """Compute the metrics document from document pages alone.

    The documents may come from several models, so the error count is unknown and set to null.
    """
    start, end = (substring_index("metadata.data_timeframe", "-", n) for n in (1, -1))
    agg_exprs = alias_columns(
        total_patients_migrated=count_if(col("page") == 0),
        total_errors=lit(None).cast("bigint"),
        data_timeframe=concat_ws("-", F.min(start), F.max(end)),
    )
    return _with_reports(pages.agg(*agg_exprs), _DocumentBackedModel(pages))


class _DocumentBackedModel(StoredModel):
    """Partial model reconstructed from documents, with only the columns the metrics need."""

    def __init__(self, pages: DataFrame) -> None:
        field_paths = {
            "facility": "encounters.providers.organization",
            "start_time": "encounters.date.start",
            "stop_time": "encounters.date.end",
        }
        visits = pages.select(*alias_columns(**field_paths)).select(
            inline(arrays_zip(*field_paths))
        )
        diagnoses = pages.select(explode("conditions.description").alias("description"))
        super().__init__({"encounters": visits, "conditions": diagnoses})

    def facility_visits(self, *columns: str) -> DataFrame:
        return self.select("encounters", "facility", *columns)


def _with_reports(counts: DataFrame, model: Model) -> DataFrame:
    stays = collect_as_array(
        facility_stays(model),
        *alias_columns(
            department="facility",
            encounter_count="encounter_count",
            average_stay_hours="avg_stay_hours",
        ),
        order=-col("encounter_count"),
    )
    conditions = collect_as_array(
        top_condition_records(model),
        *alias_columns(condition="description"),
        "num_records",
    )
    reports = alias_columns(department_utilization=stays, top_conditions=conditions)
    return counts.select(lit(METRICS_ID).alias("metrics_id"), "*", *reports)
