"""Clinical classifications: department groups, speciality groups and chronic diagnoses."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, lower, when

from carelake.functions.text import contains_any, map_values

UNKNOWN_GROUP = "Other / Unknown"

# Maps each encounter class to its department group.
DEPARTMENT_GROUPS = {
    "emergency": "Acute Care (ER/Urgent)",
    "urgentcare": "Acute Care (ER/Urgent)",
    "inpatient": "Inpatient / Acute",
    "outpatient": "Outpatient Clinic",
    "ambulatory": "Ambulatory / Clinic",
    "wellness": "Primary / Preventive",
}

# Encounter classes that are booked as appointments, and the valid appointment statuses.
APPOINTMENT_CLASSES = (
    "ambulatory",
    "outpatient",
    "wellness",
    "urgentcare",
    "emergency",
)
APPOINTMENT_STATUSES = ("scheduled", "completed", "cancelled", "no_show")


class SpecialityRule(NamedTuple):
    """Assigns a speciality to ``group`` if it contains or equals one of the given strings."""

    group: str
    contains: tuple[str, ...] = ()
    equals: tuple[str, ...] = ()


# Speciality groups in order of precedence.
SPECIALITY_RULES = (
    SpecialityRule("Pediatrics", contains=("Pediatric",)),
    SpecialityRule("Cardiology", contains=("Cardio",)),
    SpecialityRule("Oncology", contains=("Oncology",)),
    SpecialityRule("Gastroenterology", contains=("Gastroenterology",)),
    SpecialityRule("Neurology", contains=("Neurology",)),
    SpecialityRule(
        "Mental Health",
        equals=("Psychiatry", "Clinical Psychologist", "Clinical Social Worker"),
    ),
    SpecialityRule(
        "Primary Care / General",
        equals=("Family Practice", "General Practice", "Internal Medicine"),
    ),
    SpecialityRule("Emergency Medicine", equals=("Emergency Medicine",)),
    SpecialityRule("Critical Care / ICU", contains=("Critical Care",)),
    SpecialityRule("Radiology / Imaging", contains=("Radiology", "Nuclear Medicine")),
)

# Terms that flag a diagnosis as chronic. Care coordination and finance use separate lists.
CARE_CHRONIC_TERMS = ("Hypertension", "Diabetes", "Heart Disease", "COPD", "Obesity")
FINANCE_CHRONIC_TERMS = ("Hypertension", "Diabetes", "Heart", "Chronic")


def department_group(encounter_class: Column) -> Column:
    """Map an encounter class to its department group, case-insensitively; never null."""
    return coalesce(
        map_values(lower(encounter_class), DEPARTMENT_GROUPS), lit(UNKNOWN_GROUP)
    )


def speciality_group(
    speciality: Column, rules: tuple[SpecialityRule, ...] = SPECIALITY_RULES
) -> Column:
    """Map a speciality to the group of the first matching rule, case-insensitively; never null."""
    lowercased = lower(speciality)

    def matches_rule(rule: SpecialityRule) -> Column:
        has_substring = contains_any(lowercased, map(str.lower, rule.contains))
        return has_substring | lowercased.isin(*map(str.lower, rule.equals))

    return coalesce(
        *(when(matches_rule(rule), rule.group) for rule in rules), lit(UNKNOWN_GROUP)
    )


def is_appointment_class(encounter_class: Column) -> Column:
    """Return whether this encounter class is booked as an appointment; true for a null class."""
    return encounter_class.isNull() | lower(encounter_class).isin(*APPOINTMENT_CLASSES)


def is_chronic_for_care(description: Column) -> Column:
    """Return whether a diagnosis is chronic under care coordination's definition.

    Matching is case-insensitive, so ``Prediabetes`` is chronic.
    """
    return contains_any(description, CARE_CHRONIC_TERMS, ignore_case=True)


def is_chronic_for_finance(description: Column) -> Column:
    """Return whether a diagnosis is chronic under finance's definition.

    Matching is case-sensitive, so ``Prediabetes`` is not chronic.
    """
    return contains_any(description, FINANCE_CHRONIC_TERMS)
