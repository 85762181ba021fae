"""Export queries for other health systems that run against a landing folder."""

from pyspark.sql import DataFrame, SparkSession

from carelake.plans.exchange import fhir
from carelake.plans.model.study import open_study
from carelake.sources.layers import Layer


def export_fhir_resources(spark: SparkSession, folder: str) -> DataFrame:
    """Export the model as FHIR resources and return an index read back from the export."""
    study = open_study(spark, folder)
    layer = Layer.scratch(spark, "fhir")
    return fhir.build_resource_index(fhir.publish_resources(study, layer, gzip=True))
