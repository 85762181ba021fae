"""Tests for column expressions on hand-picked values. The malformed inputs are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, explode, lit

from carelake.functions import clinical, numbers, parsing, text, times
from carelake.window import StudyWindow

SAMPLE_TIMESTAMP = datetime(2017, 3, 4, 5, 6, 7)

CASES = {
    "blank": (text.blank_to_null, {"": None, " ": " ", None: None, "NULL": "NULL"}),
    "proper case": (
        text.proper_case,
        {
            "O'NEIL-smith (ICU)": "O'neil-smith (icu)",
            " 1ST  AVE": " 1st  Ave",
            "éCOLE Ñu": "École Ñu",
        },
    ),
    "patient name": (
        text.clean_patient_name,
        {
            "Ana12": "Ana",
            "A1na": "A1na",
            "123": None,
            "ana1 ": "ana1 ",
            "Ana1\n": "Ana1\n",
        },
    ),
    "provider name": (
        text.clean_provider_name,
        {"ana1_MARIA22 ruiz3": "Ana Maria Ruiz", "12": None, "1 2": " "},
    ),
    "facility name": (
        text.clean_facility_name,
        {
            "PCP42 WEST": "PCP42 WEST",
            "pcp7x": "pcp7x",
            "PCP WEST": "Pcp West",
            "": None,
        },
    ),
    "payer name": (
        text.clean_payer_name,
        {
            "no_insurance": "No Insurance",
            "UNITEDHEALTHCARE": "United Healthcare",
            "ACME_HEALTH": "Acme Health",
            None: None,
        },
    ),
    "phone": (
        text.format_phone,
        {
            "(555) 010-0199": "555-010-0199",
            "1-555-010-0199": "15550100199",
            "n/a": "",
            "": None,
        },
    ),
    "time": (
        parsing.parse_time,
        {
            "2017-03-04T05:06:07Z": SAMPLE_TIMESTAMP,
            " 2017-03-04T05:06:07.999Z": SAMPLE_TIMESTAMP,
            "2017-03-04 05:06:07 ": SAMPLE_TIMESTAMP,
            "2017-03-04": datetime(2017, 3, 4),
            "2017-03-12T02:30:00Z": datetime(2017, 3, 12, 2, 30),
            **dict.fromkeys(
                ("2017-02-29", "2017-03-04T24:00:00Z", "2017-03-04T05:06:60Z", "2017")
            ),
            **dict.fromkeys(
                ("2017-3-4", "2017-03-04 05:06", "2017-03-04T05:06:07+01:00", "now")
            ),
            **dict.fromkeys(
                ("0000-01-01", "2017-03-04\n", "\t2017-03-04", "", " ", None)
            ),
        },
    ),
    "date": (
        parsing.parse_date,
        {"2017-03-04T23:59:59Z": date(2017, 3, 4), "2017-03-04T25:00:00Z": None},
    ),
    "decimal": (
        lambda value: parsing.parse_decimal(value, 6, 3),
        {
            "0.1235": Decimal("0.124"),
            " -0.0005 ": Decimal("-0.001"),
            "+1.5e2": Decimal(150),
            "5.": Decimal(5),
            **dict.fromkeys(
                ("0e50", "0e10000", "1e-10000", "-7E-99999999999999"), Decimal(0)
            ),
            **dict.fromkeys(("1e10000", "1e99999999999999")),
            "999.9994": Decimal("999.999"),
            **dict.fromkeys(
                ("999.9995", "1,204.50", "NaN", "1e", "1e999999999", "1\n", "٣", "-")
            ),
        },
    ),
    "whole number": (
        lambda value: parsing.parse_whole_number(value, "int"),
        {
            " +007 ": 7,
            "-2147483648": -(2**31),
            **dict.fromkeys(("2147483648", "1.0", "1e2", "")),
        },
    ),
    "department": (
        clinical.department_group,
        {
            "URGENTCARE": "Acute Care (ER/Urgent)",
            "wellness ": "Other / Unknown",
            None: "Other / Unknown",
        },
    ),
    "speciality": (
        clinical.speciality_group,
        {
            "Pediatric Cardiology": "Pediatrics",
            "radiation ONCOLOGY": "Oncology",
            "psychiatry": "Mental Health",
            "Geriatric Psychiatry": "Other / Unknown",
            None: "Other / Unknown",
        },
    ),
    "chronic for care": (
        clinical.is_chronic_for_care,
        {"Prediabetes": True, "Chronic pain": False},
    ),
    "chronic for finance": (
        clinical.is_chronic_for_finance,
        {"Prediabetes": False, "Chronic pain": True},
    ),
    "age": (
        lambda birthdate: times.years_between(
            birthdate.cast("date"), times.timestamp_literal(date(2019, 2, 28))
        ),
        {
            "2000-02-28": 19,
            "2000-02-29": 18,
            "2020-02-27": 0,
            "2020-02-28": -1,
            None: None,
        },
    ),
    "minutes across a clock change": (
        lambda stop: times.minutes_between(
            times.timestamp_literal(datetime(2017, 3, 12, 1, 30)),
            stop.cast("timestamp_ntz"),
        ),
        {
            "2017-03-12 02:30:59": 60,
            "2017-03-12 01:29:01": 0,
            "2017-03-12 01:29:00": -1,
        },
    ),
    "ratio at a tie": (
        lambda amount: numbers.rounded_ratio(amount.cast("decimal(9,2)"), lit(2), 9, 2),
        {"5.35": Decimal("2.68"), "-5.35": Decimal("-2.68"), "0.01": Decimal("0.01")},
    ),
}


@pytest.mark.parametrize("case", CASES)
def test_column_expression(spark, case):
    expression, expected = CASES[case]
    input_df = spark.range(1).select(explode(lit(list(expected))).alias("value"))
    assert (
        dict(input_df.select("value", expression(col("value"))).collect()) == expected
    )


def test_study_window_label_and_parsing():
    window = StudyWindow.parse("2017-01-01/2019-01-01")
    assert (window.label, StudyWindow.parse(str(window))) == ("2017-2018", window)
    assert StudyWindow.parse("2017-07-01/2019-01-02").label == "2017-2019"
    with pytest.raises(ValueError, match="empty"):
        StudyWindow.parse("2019-01-01/2019-01-01")
