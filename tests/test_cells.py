"""Dates, ages and register cell rendering."""

import datetime as dt

from pyspark.sql import functions as F

from carebook.functions import render
from carebook.functions.dates import decimal_age, full_months
from carebook.plans.measures import age_group


def one(spark, col):
    return spark.range(1).select(col.alias("x")).first()["x"]


def test_full_months_and_ages(spark):
    b = F.lit(dt.date(2012, 1, 31))
    assert one(spark, full_months(b, F.lit(dt.date(2012, 2, 29)))) == 0
    assert one(spark, full_months(b, F.lit(dt.date(2012, 3, 31)))) == 2
    assert one(spark, decimal_age(F.lit(dt.date(2000, 7, 2)), F.lit(dt.date(2012, 7, 1)))) == 11.92
    assert one(spark, decimal_age(F.lit(dt.date(2013, 7, 2)), F.lit(dt.date(2012, 7, 1)))) == -1.08
    assert one(spark, age_group(F.lit(17))) == "UNDER_EIGHTEEN_MONTHS"
    assert one(spark, age_group(F.lit(18))) == "EIGHTEEN_MONTHS_TO_FIVE_YEARS"
    assert one(spark, age_group(F.lit(143))) == "FIVE_YEARS_TO_TWELVE_YEARS"
    assert one(spark, age_group(F.lit(144))) == "ABOVE_TWELVE_YEARS"
    assert one(spark, age_group(F.lit(None).cast("int"))) is None


def test_date_lists_and_tb_cells(spark):
    dates = F.array(*[F.lit(dt.datetime.fromisoformat(x)) for x in ("2012-12-05", "2013-04-02", "2013-05-25")])
    assert one(spark, render.date_list_cell(dates)) == "12/2012\n04/2013\n05/2013"
    assert one(spark, render.date_list_cell(F.array().cast("array<timestamp_ntz>"))) == ""
    assert one(spark, render.date_list_cell(F.lit(None).cast("array<timestamp_ntz>"))) is None
    assert one(spark, render.date_list_cell(dates, "MM/yyyy", "[%s]")).startswith("[12/2012]\n")
    assert one(spark, render.tb_treatment_cell(dates, F.lit("TB/560/2013"))) == "12/2012\n04/2013\n05/2013\nTB/560/2013"
    assert one(spark, render.tb_treatment_cell(dates, F.lit("  "))) == "12/2012\n04/2013\n05/2013"


def test_measurement_and_stage_cells(spark):
    assert one(spark, render.measurement_cell(F.lit(1234.25), F.lit("cells/µL"), F.lit(True))) == "1,234.2 cells/µL"
    assert one(spark, render.measurement_cell(F.lit(5.0), F.lit(None).cast("string"), F.lit(True))) == "5.0 null"
    assert one(spark, render.measurement_cell(F.lit(5.0), F.lit("kg"), F.lit(False))) == ""
    assert one(spark, render.who_stage_cell(F.lit(1222), F.lit(dt.datetime(2012, 3, 4)))) == "WHO Stage 3\n04/03/2012"
    assert one(spark, render.who_stage_cell(F.lit(9999))) == ""
    assert one(spark, render.interval_line(F.lit(None).cast("timestamp_ntz"), F.lit(dt.datetime(1975, 10, 16)))) == \
        "Unknown - 16/10/1975"


def test_address_cell(spark):
    row = spark.createDataFrame([("Kapsabet", None, "Loc", "Div", "Dist", "Prov", "30300", "0.2", "35.1", "Kenya")],
                                "city_village string, address5 string, address6 string, address4 string, "
                                "county_district string, state_province string, postal_code string, latitude string, "
                                "longitude string, country string")
    assert row.select(render.address_cell()).first()[0] == (
        "Village: Kapsabet\nSublocation: ___, Location: Loc\nDivision: Div, District: Dist\n"
        "Province: Prov, Postal Code: 30300\nGPS: 0.2, 35.1\nCountry: Kenya")
