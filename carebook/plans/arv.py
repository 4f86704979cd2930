"""ARV drugs per encounter.

One scan of the regimen questions feeds a per-encounter ``bit_or`` of
ingredient masks; ``on_art`` is read from the mask's popcount. The same plan
serves the current-drug and drug-history questions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carebook.config import DEFAULT_CODES, Codes
from carebook.operators.flags import code_masks, flag_columns, mask_of
from carebook.plans.base import live_obs
from carebook.sources.tables import Tables


def _arv_table(t: Tables, questions, codes: Codes) -> DataFrame:
    names = list(codes.arv_ingredients)
    triple_bit = 1 << len(names)
    masks = code_masks(codes.arv_ingredients, {c: triple_bit for c in codes.arv_triple_combinations})
    rows = (live_obs(t, concepts=questions, cond=F.col("value_coded").isin(list(masks)), distinct=False)
            .select("encounter_id", "encounter_patient_id", "encounter_location_id",
                    "encounter_datetime", mask_of(F.col("value_coded"), masks).alias("mask")))
    # patient, site and time come from the encounter, so they are constant per encounter_id
    per_enc = rows.groupBy("encounter_id").agg(
        F.bit_or("mask").alias("mask"),
        F.any_value("encounter_patient_id").alias("patient_id"),
        F.any_value("encounter_location_id").alias("location_id"),
        F.any_value("encounter_datetime").alias("encounter_date"))
    ingredient_bits = (1 << len(names)) - 1
    on_art = ((F.bit_count(F.col("mask").bitwiseAND(ingredient_bits)) >= codes.arv_min_ingredients)
              | (F.col("mask").bitwiseAND(triple_bit) != 0)).cast("int")
    return per_enc.select("encounter_id", "patient_id", "location_id", "encounter_date",
                          on_art.alias("on_art"), *flag_columns(F.col("mask"), names))


def arv_current(t: Tables, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Per encounter: ingredients currently taken, and ``on_art`` (three or more, or a triple pill)."""
    return _arv_table(t, codes.arv_current_questions, codes)


def arv_previous(t: Tables, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Per encounter: ingredients reported as taken before, with the same ``on_art`` rule."""
    return _arv_table(t, codes.arv_previous_questions, codes)
