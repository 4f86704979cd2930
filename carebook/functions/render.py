"""Register cell rendering as built-in Column expressions.

Cells with several values put one value per line. A missing date prints
'Unknown' where the register says so; otherwise the rules below apply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carebook.config import DEFAULT_CODES, Codes

DAY_PATTERN = "dd/MM/yyyy"
MONTH_PATTERN = "MM/yyyy"
LINE = "\n"


def who_stage_number(answer: Column, codes: Codes = DEFAULT_CODES) -> Column:
    out = None
    for i, (a, p) in enumerate(zip(codes.who_adult_answers, codes.who_peds_answers)):
        cond = answer.isin(a, p)
        out = F.when(cond, i + 1) if out is None else out.when(cond, i + 1)
    return out


def who_stage_cell(answer: Column, when: Column | None = None, codes: Codes = DEFAULT_CODES) -> Column:
    """'WHO Stage n' (with the date on a second line when given); empty for other answers."""
    n = who_stage_number(answer, codes)
    text = F.concat(F.lit("WHO Stage "), n.cast("string"))
    if when is not None:
        text = F.concat(text, F.lit(LINE), F.date_format(when, DAY_PATTERN))
    return F.when(n.isNotNull(), text).otherwise(F.lit(""))


def measurement_cell(value: Column, units: Column, is_numeric: Column, precision: int = 1) -> Column:
    """'<value> <units>' with grouping separators and fixed decimals; empty when not applicable."""
    # rounded as the decimal that was entered: 2.45 is a tie and goes to 2.4
    rounded = F.bround(value.cast("decimal(38,10)"), precision)
    text = F.concat(F.format_number(rounded, precision), F.lit(" "), F.coalesce(units, F.lit("null")))
    return F.when(value.isNotNull() & F.coalesce(is_numeric, F.lit(False)), text).otherwise(F.lit(""))


def date_list_cell(dates: Column, pattern: str = MONTH_PATTERN, template: str = "%s") -> Column:
    """One formatted date per line inside ``template``; an empty list is empty, null stays null."""
    before, _, after = template.partition("%s")
    return F.array_join(F.transform(dates, lambda d: F.concat(F.lit(before), F.date_format(d, pattern),
                                                               F.lit(after))), LINE)


def interval_line(start: Column, stop: Column) -> Column:
    """'start - stop'; a missing start prints 'Unknown', a missing stop prints nothing."""
    return F.concat(F.coalesce(F.date_format(start, DAY_PATTERN), F.lit("Unknown")), F.lit(" - "),
                    F.coalesce(F.date_format(stop, DAY_PATTERN), F.lit("")))


def render_intervals(intervals: DataFrame, keys=("person_id", "drug")) -> DataFrame:
    """Per key, the intervals' lines in ``interval_no`` order."""
    lines = intervals.select(*keys, F.struct("interval_no", interval_line(F.col("start_time"), F.col("stop_time"))
                                             .alias("line")).alias("_l"))
    return lines.groupBy(*keys).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("_l")), lambda x: x["line"]), LINE).alias("cell"))


def tb_treatment_cell(dates: Column, registration: Column) -> Column:
    """Start months, then the TB registration number when not blank."""
    months = F.transform(F.coalesce(dates, F.array().cast("array<timestamp_ntz>")),
                         lambda d: F.date_format(d, MONTH_PATTERN))
    reg = F.when(registration.isNotNull() & ~registration.rlike(r"^\s*$"), F.array(registration)).otherwise(
        F.array().cast("array<string>"))
    return F.array_join(F.concat(months, reg), LINE)


def eligibility_cells(reason: Column, evidence: Column, when: Column) -> tuple[Column, Column]:
    """Reason with its evidence lines, and the date (empty when null)."""
    return (F.concat_ws(LINE, reason, evidence),
            F.coalesce(F.date_format(when, DAY_PATTERN), F.lit("")))


def address_cell(prefix: str = "") -> Column:
    """Six labeled address lines; a missing part prints '___'."""
    def part(name: str) -> Column:
        return F.coalesce(F.col(f"{prefix}{name}"), F.lit("___"))
    return F.concat(
        F.lit("Village: "), part("city_village"), F.lit(LINE),
        F.lit("Sublocation: "), part("address5"), F.lit(", Location: "), part("address6"), F.lit(LINE),
        F.lit("Division: "), part("address4"), F.lit(", District: "), part("county_district"), F.lit(LINE),
        F.lit("Province: "), part("state_province"), F.lit(", Postal Code: "), part("postal_code"), F.lit(LINE),
        F.lit("GPS: "), part("latitude"), F.lit(", "), part("longitude"), F.lit(LINE),
        F.lit("Country: "), part("country"))
