"""Entry points that run the machine learning jobs on a landing folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from carelake.plans.learning.patterns import find_frequent_diagnosis_sets
from carelake.plans.learning.readmission_risk import publish_risk_model
from carelake.plans.learning.segments import publish_segments
from carelake.plans.model.study import open_study
from carelake.plans.population.views import open_population
from carelake.sources.layers import Layer


def comorbidity_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Return all frequent diagnosis combinations, as candidates for joint clinics."""
    return find_frequent_diagnosis_sets(open_population(spark, folder))


def predict_readmission(spark: SparkSession, folder: str) -> DataFrame:
    """Score readmission risk for the final year's inpatient stays, training on earlier stays."""
    study = open_study(spark, folder)
    split_date = date(study.window.years[-1], 1, 1)
    return publish_risk_model(
        study, study.window, split_date, Layer.scratch(spark, "risk")
    )["scores"]


def patient_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster patients into up to five segments for targeted care management."""
    population = open_population(spark, folder)
    return publish_segments(population, Layer.scratch(spark, "segments"))["segments"]
