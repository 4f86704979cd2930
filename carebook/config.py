"""Clinical codes, thresholds and windows used by the clinical plans.

Every number a rule depends on lives here, in one frozen object, so a site with
a different concept dictionary can pass its own ``Codes`` instead of editing
the plans. Values are concept ids of the source medical record system.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from types import MappingProxyType


def _frozen(d: dict) -> MappingProxyType:
    return MappingProxyType(dict(d))


# ARV ingredient flags: flag name -> answer concept ids that set it.
ARV_INGREDIENTS = _frozen({
    "abacavir": (814, 817, 6679),
    "atazanavir": (6159, 6160),
    "darunavir": (6157,),
    "didanosine": (796,),
    "efavirenz": (633, 6964),
    "emtricitabine": (791, 6180),
    "etravirine": (6158,),
    "indinavir": (749,),
    "lamivudine": (628, 630, 792, 817, 1400, 6467, 6679, 6964, 6965),
    "lopinavir": (794,),
    "nelfinavir": (635,),
    "nevirapine": (631, 792, 6467),
    "raltegravir": (6156,),
    "ritonavir": (794, 795, 6160),
    "stavudine": (625, 792, 6965),
    "tenofovir": (802, 1400, 6180, 6964),
    "zidovudine": (630, 797, 817, 6467),
    "unknown": (5811,),
    "other": (5424,),
})

# Entry-point labels keyed by the dictionary name of the answer concept.
ENTRY_POINT_NAMES = _frozen({
    "MOBILE VOLUNTARY COUNSELING AND TESTING": "MVCT",
    "MATERNAL CHILD HEALTH PROGRAM": "MCH",
    "PREVENTION OF MOTHER-TO-CHILD TRANSMISSION OF HIV": "PMTCT",
    "VOLUNTARY COUNSELING AND TESTING CENTER": "VCT",
    "TUBERCULOSIS": "TB",
    "HOME BASED TESTING PROGRAM": "HCT",
    "INPATIENT CARE OR HOSPITALIZATION": "IPD",
    "PROVIDER INITIATED TESTING AND COUNSELING": "PITC",
    "PEDIATRIC OUTPATIENT CLINIC": "POC",
})


@dataclass(frozen=True)
class Codes:
    """Concept ids, encounter types and thresholds of the register rules."""

    # answers
    yes: int = 1065
    no: int = 1066
    positive: int = 703
    negative: int = 664
    # ARV regimens
    arv_current_questions: tuple = (966, 1088, 1250, 1895, 2154)
    arv_previous_questions: tuple = (1086, 1087, 2157)
    arv_ingredients: MappingProxyType = field(default_factory=lambda: ARV_INGREDIENTS)
    arv_triple_combinations: tuple = (792, 817, 6467, 6964)
    arv_min_ingredients: int = 3
    # HIV tests and enrollment
    hiv_test_questions: tuple = (1040, 1030, 1042)
    hiv_positive_extra: tuple = (6042, 1169)  # question, answer
    hiv_encounter_types: tuple = (1, 2, 3, 4, 13)
    pediatric_encounter_types: tuple = (3, 4)
    care_encounter_types: tuple = (1, 2, 3, 4, 10, 11, 12, 13, 17, 18, 19, 20, 21, 22, 23,
                                   25, 26, 44, 46, 47, 48, 67)
    transfer_in: tuple = (7015, 1287)
    transfer_out: tuple = (1285, 1287)
    discontinuation: tuple = ((1946, 1065), (1596, 1946))
    test_patient_attribute: int = 28
    enrollment_adult_age_years: float = 2.0
    # WHO stage
    who_adult_question: int = 5356
    who_peds_question: int = 1224
    who_adult_answers: tuple = (1204, 1205, 1206, 1207)
    who_peds_answers: tuple = (1220, 1221, 1222, 1223)
    # labs and measurements
    cd4_count: int = 5497
    cd4_percent: int = 730
    dna_pcr: int = 1030
    weight: int = 5089
    height: int = 5090
    return_visit_questions: tuple = (1502, 5096)
    return_visit_date: int = 5096
    # visits counted for return dates and outcome
    visit_encounter_types: tuple = (1, 2, 3, 4, 13, 14, 15, 17, 18, 19, 20, 21, 22, 23, 26)
    visit_forms: tuple = (248, 249)
    death_report_encounter_type: int = 31
    death_questions: tuple = (1570, 1734, 1573)
    death_coded: tuple = ((6206, 159), (1733, 159), (1596, 1593))
    ltfu_grace_days: int = 93
    default_return_days: int = 21
    # attributes and identifiers
    health_center_attribute: int = 7
    entry_point_attribute: int = 8
    phone_attribute: int = 10
    tb_registration_attribute: int = 17
    moved_void_reason_prefix: str = "New value: "
    ccc_identifier_type: int = 11
    universal_identifier_type: int = 8
    record_number_identifier_type: int = 3
    # CTX, INH, fluconazole, TB
    ctx_started: tuple = (1263, 916)
    inh_answer: int = 656
    inh_questions: tuple = (1270, 1193, 1110, 1637, 1111, 6903, 1264, 1113)
    tb_start_date_question: int = 1113
    tb_stop_date_question: int = 2041
    tb_treatment_started: tuple = (1268, 1256)
    # medication start and stop events: (question, answer or None for any answer)
    ctx_starts: tuple = ((1263, None), (1193, 916), (1109, 916))
    ctx_stops: tuple = ((1262, None), (1925, None), (1261, 1260))
    fluconazole_starts: tuple = ((1277, 1256), (1278, 747))
    fluconazole_stops: tuple = ((1277, 1260),)
    # TB screening status lines, first match wins (see plans.retrieval.tb_status)
    tb_on_treatment_answer: int = 1260
    tb_screening_question: int = 307
    tb_symptom_question: int = 7178
    tb_not_done_answer: int = 1118
    tb_no_signs_answer: int = 1115
    tb_suspect_question: int = 5959
    tb_suspect_answers: tuple = (1073, 1074, 1079)
    tb_contact_question: int = 1069
    tb_contact_answer: int = 6171
    tb_prophylaxis_question: int = 1270
    tb_treatment_question: int = 1268
    tb_treatment_not_answer: int = 1107
    # pregnancy evidence: (questions, answers); answers None = any answer
    preg_status: tuple = (5272, 1065)
    preg_probable: tuple = ((6042, 1790), (44, 46, 47))
    preg_test: tuple = (45, 703)
    preg_test_other: tuple = (1856, 1175)  # question, the answer that does not count
    preg_visit_reason: tuple = ((1834, 1835), 1831)
    preg_antenatal: tuple = (2055, 1065)
    preg_arv: tuple = ((1181, 1148), (1251, 1776))
    preg_arv_other: tuple = (1992, (1066, 67))  # question, the answers that do not count
    preg_stated_edd: tuple = (1854, 5596)
    preg_fundal_height: int = 1855
    preg_gestation_weeks_or_months: int = 5992
    preg_gestation_weeks: int = 1279
    preg_lmp: int = 1836
    gestation_months_max: int = 9
    term_days: int = 280
    # pregnancy
    pregnancy_exclusion_form: int = 245
    pregnancy_window_weeks: int = 40
    due_date_stale_days: int = 37
    lmp_to_edd_days: int = 287
    # matching windows
    baseline_days_before: int = 21
    baseline_days_after: int = 7
    milestone_half_window_days: int = 14
    milestone_cycle_months: int = 24


DEFAULT_CODES = Codes()
