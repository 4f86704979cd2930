"""Time-ordered clinical rules: medication intervals, running clinical state,
ART eligibility, baseline values at ART start and follow-up milestones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carebook.config import DEFAULT_CODES, Codes
from carebook.functions.dates import add_months_keep_time, as_of_ts, full_months
from carebook.operators.intervals import START, STOP, pair_intervals
from carebook.operators.nearest import MICROS_PER_DAY, milestone_matches, nearest_in_window
from carebook.operators.numbering import number_rows_split
from carebook.plans.base import live, obs_where
from carebook.plans.retrieval import tb_screening_obs, tb_status
from carebook.sources.tables import Tables


def _is(q: int, a: int | None = None) -> Column:
    c = F.col("concept_id") == q
    return c if a is None else c & (F.col("value_coded") == a)


def _any_of(pairs) -> Column:
    cond = F.lit(False)
    for q, a in pairs:
        cond = cond | (_is(q) & F.col("value_coded").isNotNull() if a is None else _is(q, a))
    return cond


def medication_events(t: Tables, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Start and stop events of cotrimoxazole, fluconazole and TB treatment, tagged in one obs scan."""
    ctx_start, ctx_stop = _any_of(codes.ctx_starts), _any_of(codes.ctx_stops)
    flu_start, flu_stop = _any_of(codes.fluconazole_starts), _any_of(codes.fluconazole_stops)
    tb_start, tb_stop = _is(codes.tb_start_date_question), _is(codes.tb_stop_date_question)
    concepts = {q for q, _ in codes.ctx_starts + codes.ctx_stops + codes.fluconazole_starts + codes.fluconazole_stops}
    concepts |= {codes.tb_start_date_question, codes.tb_stop_date_question}
    obs = obs_where(t, concepts=sorted(concepts))
    tagged = obs.select(
        "person_id",
        F.when(ctx_start | ctx_stop, F.lit("CTX")).when(flu_start | flu_stop, F.lit("FLUCONAZOLE"))
        .when(tb_start | tb_stop, F.lit("TB")).alias("drug"),
        F.when(ctx_start | flu_start | tb_start, F.lit(START))
        .when(ctx_stop | flu_stop | tb_stop, F.lit(STOP)).alias("kind"),
        F.when(tb_start | tb_stop, F.col("value_datetime")).otherwise(F.col("obs_datetime")).alias("time"))
    return tagged.filter(F.col("drug").isNotNull() & F.col("time").isNotNull())


def medication_intervals(t: Tables, as_of, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Per (person, drug): start-stop intervals up to ``as_of`` (inclusive)."""
    return pair_intervals(medication_events(t, codes), ["person_id", "drug"], as_of=as_of_ts(as_of))


def _stage_number(answer: Column, answers) -> Column:
    out = None
    for i, a in enumerate(answers):
        out = F.when(answer == a, i + 1) if out is None else out.when(answer == a, i + 1)
    return out


def clinical_snapshots(t: Tables, as_of, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Running state after each relevant obs: latest stages, CD4 count and percent, ever-positive PCR.

    Computed in two levels so one person with a very long history never
    needs one window task: a per-(person, day) summary carries each day's
    closing state forward over a small per-person window of days, and each
    day's own rows are scanned in a (person, day) window starting from that
    carried state.
    """
    cut = as_of_ts(as_of)
    adult, peds = _is(codes.who_adult_question), _is(codes.who_peds_question)
    count, pct = _is(codes.cd4_count), _is(codes.cd4_percent)
    pcr = _is(codes.dna_pcr, codes.positive)
    relevant = (((adult | peds) & F.col("value_coded").isNotNull())
                | ((count | pct) & F.col("value_numeric").isNotNull()) | pcr)
    obs = (obs_where(t, relevant & (F.col("obs_datetime") <= cut),
                     [codes.who_adult_question, codes.who_peds_question, codes.cd4_count, codes.cd4_percent,
                      codes.dna_pcr])
           .dropDuplicates(["person_id", "obs_id"]))
    obs = obs.select(
        "person_id", "obs_id", "obs_datetime", F.to_date("obs_datetime").alias("day"),
        F.when(adult, _stage_number(F.col("value_coded"), codes.who_adult_answers)).alias("a"),
        F.when(peds, _stage_number(F.col("value_coded"), codes.who_peds_answers)).alias("p"),
        F.when(count, F.col("value_numeric")).alias("c"),
        F.when(pct, F.col("value_numeric")).alias("pc"),
        F.when(pcr, F.lit(True)).alias("r"))
    kinds = ["a", "p", "c", "pc"]
    key = F.struct("obs_datetime", "obs_id")
    days = obs.groupBy("person_id", "day").agg(
        *[F.max_by(F.col(k), F.when(F.col(k).isNotNull(), key)).alias(k) for k in kinds], F.max("r").alias("r"))
    earlier = Window.partitionBy("person_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("person_id", "day", *[F.last(k, ignorenulls=True).over(earlier).alias(f"_in_{k}")
                                                for k in kinds], F.max("r").over(earlier).alias("_in_r"))
    within = (Window.partitionBy("person_id", "day").orderBy("obs_datetime", "obs_id")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    df = obs.join(carried, ["person_id", "day"])
    state = {k: F.coalesce(F.last(k, ignorenulls=True).over(within), F.col(f"_in_{k}")) for k in kinds}
    return df.select(
        "person_id", "obs_id", "obs_datetime",
        state["a"].cast("int").alias("adult_stage"), state["p"].cast("int").alias("peds_stage"),
        state["c"].alias("cd4_count"), state["pc"].alias("cd4_percent"),
        F.when(F.coalesce(F.max("r").over(within), F.col("_in_r")), F.lit(True)).alias("pcr_positive"))


ELIGIBILITY_CLINICAL_ONLY = "Clinical Only"
ELIGIBILITY_CD4 = "Clinical + CD4"
ELIGIBILITY_CD4_PCR = "Clinical + CD4 + HIV DNA PCR"
ELIGIBILITY_PCR = "Clinical + HIV DNA PCR"


def first_eligible(t: Tables, as_of, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Per person, the first snapshot up to ``as_of`` that meets an age-specific rule: ``eligible_at``, ``reason``, ``evidence``.

    A snapshot depends on earlier obs only, so the answer for an earlier date is this one if it is not later.
    """
    snaps = clinical_snapshots(t, as_of, codes)
    births = t.person.select("person_id", "birthdate").filter(F.col("birthdate").isNotNull())
    df = snaps.join(births, "person_id").withColumn("age", full_months(F.col("birthdate"), F.col("obs_datetime")))
    age, p, a = F.col("age"), F.col("peds_stage"), F.col("adult_stage")
    c, pc, r = F.col("cd4_count"), F.col("cd4_percent"), F.coalesce(F.col("pcr_positive"), F.lit(False))
    peds12, adult12 = p.isin(1, 2), a.isin(1, 2)
    # rule: (condition, reason, stage shown, evidence kinds)
    rules = [
        ((age < 144) & (p == 4), ELIGIBILITY_CLINICAL_ONLY, p, "S"),
        ((age < 144) & (p == 3) & (c < 500) & (pc < 25), ELIGIBILITY_CD4, p, "SCP"),
        ((age < 18) & (p == 2) & (c < 500) & r, ELIGIBILITY_CD4_PCR, p, "SCR"),
        ((age < 18) & (p == 1) & r, ELIGIBILITY_PCR, p, "SR"),
        ((age >= 18) & (age < 60) & peds12 & (pc < 20), ELIGIBILITY_CD4, p, "SP"),
        ((age >= 60) & (age < 144) & peds12 & (pc < 25), ELIGIBILITY_CD4, p, "SP"),
        ((age >= 144) & peds12 & (c < 350), ELIGIBILITY_CD4, p, "SC"),
        ((age >= 144) & adult12 & (c < 350), ELIGIBILITY_CD4, a, "SC"),
        ((age >= 144) & a.isin(3, 4), ELIGIBILITY_CLINICAL_ONLY, a, "S"),
    ]
    lines = {
        "C": F.concat(F.lit("CD4 Count: "), F.round(c, 0).cast("long").cast("string")),
        "P": F.concat(F.lit("CD4 %: "), F.round(pc, 0).cast("long").cast("string")),
        "R": F.lit("HIV DNA PCR: Positive"),
    }
    reason, evidence = None, None
    for cond, why, stage, kinds in rules:
        ev = F.concat_ws("\n", *[F.concat(F.lit("WHO Stage "), stage.cast("string")) if k == "S" else lines[k]
                                 for k in kinds])
        reason = F.when(cond, why) if reason is None else reason.when(cond, why)
        evidence = F.when(cond, ev) if evidence is None else evidence.when(cond, ev)
    df = df.select("person_id", "obs_id", "obs_datetime", reason.alias("reason"), evidence.alias("evidence"))
    # people are dropped after the aggregate: an earlier filter on the reason would work out the age again for every rule
    first = df.groupBy("person_id").agg(
        F.min_by(F.struct("obs_datetime", "reason", "evidence"),
                 F.when(F.col("reason").isNotNull(), F.struct("obs_datetime", "obs_id"))).alias("_e"))
    return first.filter(F.col("_e").isNotNull()).select("person_id", F.col("_e.obs_datetime").alias("eligible_at"), "_e.reason", "_e.evidence")


def eligibility_date(art_start: Column) -> Column:
    """When someone became eligible, unless ART had begun before."""
    return F.when(~F.coalesce(F.col("eligible_at") > art_start, F.lit(False)), F.col("eligible_at"))


def art_eligibility(t: Tables, art_start: DataFrame, as_of, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Per person who ever met an eligibility rule: date, reason and evidence of the first time."""
    start = art_start.select(F.col("patient_id").alias("person_id"), "art_start_date")
    return first_eligible(t, as_of, codes).join(start, "person_id", "left").select(
        "person_id", eligibility_date(F.col("art_start_date")).alias("eligibility_date"), "reason", "evidence")


def anchors_of(art_start: DataFrame) -> DataFrame:
    return art_start.filter(F.col("art_start_date").isNotNull()).select(
        F.col("patient_id").alias("person_id"), F.col("art_start_date").alias("anchor"))


def baseline_obs(t: Tables, art_start: DataFrame, concepts, as_of, age_limit: int | None = None,
                 codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Per anchored patient, the obs of ``concepts`` nearest ART start, -21 to +7 days inclusive."""
    anchors = anchors_of(art_start)
    if age_limit is not None:
        births = t.person.select("person_id", "birthdate")
        anchors = anchors.join(births, "person_id", "left").withColumn(
            "_over", F.coalesce(F.floor(full_months(F.col("birthdate"), F.col("anchor")) / 12) > age_limit,
                                F.lit(False))).drop("birthdate")
    obs = obs_where(t, concepts=concepts).select(
        "person_id", "obs_id", "concept_id", "obs_datetime", "value_numeric", "value_coded")
    lo = F.timestamp_add("DAY", F.lit(-codes.baseline_days_before), F.col("anchor"))
    hi = F.timestamp_add("DAY", F.lit(codes.baseline_days_after), F.col("anchor"))
    in_window = (F.col("obs_datetime") >= lo) & (F.col("obs_datetime") <= hi)
    if age_limit is not None:
        in_window = in_window & ~F.col("_over")
    distance = F.abs(F.datediff(F.to_date("obs_datetime"), F.to_date("anchor")))
    best = nearest_in_window(anchors, obs, "person_id", "anchor", "obs_datetime", distance, in_window,
                             ["obs_id"], ["obs_id", "concept_id", "obs_datetime", "value_numeric", "value_coded"])
    ok = F.col("_best.obs_datetime") <= as_of_ts(as_of)
    return best.select(F.col("person_id").alias("patient_id"),
                       *[F.when(ok, F.col(f"_best.{c}")).alias(c)
                         for c in ["obs_id", "concept_id", "obs_datetime", "value_numeric", "value_coded"]])


BASELINE = 0   # the month under which ``measurements_from_start`` gives the values at ART start


def measurements_from_start(t: Tables, art_start: DataFrame, months: Sequence[int] = (), codes: Codes = DEFAULT_CODES) -> DataFrame:
    """The obs nearest ART start and nearest each follow-up milestone, for all measures in one join.

    One row per (person, measure, month, milestone) with a match. Measures are 'who', 'cd4', 'height' and
    'weight' at the start (``month`` is ``BASELINE``; height and weight up to age 12 only), and 'cd4', 'weight' and 'tb' at
    the milestones of ``months``. ``best`` holds the obs. Windows and ties are those of ``baseline_obs``,
    ``milestone_values`` and ``milestone_tb_status``.
    """
    groups = {"who": (codes.who_adult_question, codes.who_peds_question), "cd4": (codes.cd4_count, codes.cd4_percent),
              "height": (codes.height,), "weight": (codes.weight,)}
    measure = F.coalesce(*[F.when(F.col("concept_id").isin(*concepts), F.lit(name)) for name, concepts in groups.items()])
    status = F.when(F.lit(bool(months)) & F.col("value_coded").isNotNull(), tb_status(F.col("concept_id"), F.col("value_coded"), codes))
    concepts = None if months else [c for group in groups.values() for c in group]
    events = (obs_where(t, concepts=concepts)
              .select("person_id", "obs_id", "obs_datetime", "concept_id", "value_numeric", "value_coded", status.alias("status"),
                      F.explode(F.array_compact(F.array(measure, F.when(status.isNotNull(), F.lit("tb"))))).alias("measure")))
    births = t.person.select("person_id", "birthdate")
    anchors = anchors_of(art_start).join(births, "person_id", "left").select(
        "person_id", "anchor", F.coalesce(F.floor(full_months(F.col("birthdate"), F.col("anchor")) / 12) > 12, F.lit(False)).alias("grown"))
    rows = anchors.join(events, "person_id").withColumn("month", F.explode(F.array(*[F.lit(m) for m in (BASELINE, *months)])))

    cycle, at_start, kind = codes.milestone_cycle_months, F.col("month") == BASELINE, F.col("measure")
    turn = F.round((F.months_between("obs_datetime", "anchor") - F.col("month")) / F.lit(cycle), 0).cast("int")
    rows = rows.withColumn("milestone", F.when(at_start, F.lit(BASELINE)).otherwise(F.col("month") + F.lit(cycle) * turn))
    away = F.abs(F.timestamp_diff("MICROSECOND", add_months_keep_time(F.col("anchor"), F.col("milestone")), F.col("obs_datetime")))
    days = F.abs(F.datediff(F.to_date("obs_datetime"), F.to_date("anchor")))
    near_start = (F.col("obs_datetime").between(F.timestamp_add("DAY", F.lit(-codes.baseline_days_before), F.col("anchor")),
                                                F.timestamp_add("DAY", F.lit(codes.baseline_days_after), F.col("anchor")))
                  & (kind != "tb") & ~(F.col("grown") & kind.isin("height", "weight")))
    near_milestone = ((F.col("milestone") >= F.col("month")) & (F.col("away") < codes.milestone_half_window_days * MICROS_PER_DAY)
                      & ((kind == "tb") | (kind.isin("cd4", "weight") & F.col("value_numeric").isNotNull())))
    rows = rows.withColumn("away", F.when(at_start, days.cast("long")).otherwise(away))
    values = F.struct("obs_id", "obs_datetime", "concept_id", "value_numeric", "value_coded", "status")
    # at the start ties go to the lower id, at a milestone to the earlier obs
    order = F.struct("away", F.when(~at_start, F.col("obs_datetime")).alias("at"), "obs_id")
    return (rows.filter(F.when(at_start, near_start).otherwise(near_milestone))
            .groupBy("person_id", "measure", "month", "milestone").agg(F.min_by(values, order).alias("best")))


def art_start_baselines(t: Tables, art_start: DataFrame, as_of, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Baseline WHO stage, CD4, height and weight at ART start for every patient on ART."""
    found = measurements_from_start(t, art_start, codes=codes).filter(F.col("best.obs_datetime") <= as_of_ts(as_of))

    def value(measure: str, column: str) -> Column:
        return F.max(F.when(F.col("measure") == measure, F.col(f"best.{column}")))

    per = found.groupBy("person_id").agg(
        value("who", "value_coded").alias("who_stage_answer"), value("cd4", "value_numeric").alias("cd4_value"),
        value("cd4", "concept_id").alias("cd4_concept_id"), value("height", "value_numeric").alias("height"),
        value("weight", "value_numeric").alias("weight"))
    return anchors_of(art_start).join(per, "person_id", "left").drop("anchor").withColumnRenamed("person_id", "patient_id")


def anchored_obs_series(t: Tables, art_start: DataFrame, concepts) -> DataFrame:
    """Each anchored patient's obs of ``concepts`` at any date, numbered by time, with the anchor."""
    obs = obs_where(t, concepts=concepts).select("person_id", "obs_id", "obs_datetime", "value_numeric")
    df = anchors_of(art_start).join(obs, "person_id").dropDuplicates(["person_id", "obs_id"])
    df = number_rows_split(df, ["person_id"], [("_day", F.to_date("obs_datetime"), F.col("_day").asc())],
                           [F.col("obs_datetime"), F.col("obs_id")], "seq")
    return df.select(F.col("person_id").alias("patient_id"), F.col("anchor").alias("anchor_date"), "obs_id",
                     "obs_datetime", "value_numeric", "seq")


def milestone_values(t: Tables, art_start: DataFrame, concepts, month, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Per (patient, milestone): the numeric obs nearest anchor + month + 24k months, within 14 days."""
    obs = obs_where(t, F.col("value_numeric").isNotNull(), concepts).select(
        "person_id", "obs_id", "obs_datetime", "value_numeric", "concept_id")
    m = milestone_matches(anchors_of(art_start), obs, "person_id", "anchor", "obs_datetime", month,
                          codes.milestone_cycle_months, codes.milestone_half_window_days,
                          ["obs_id", "obs_datetime", "value_numeric", "concept_id"], ["obs_datetime", "obs_id"])
    return m.select(F.col("person_id").alias("patient_id"), "month", "milestone", "_best.obs_id",
                    "_best.obs_datetime", "_best.value_numeric", "_best.concept_id")


def milestone_tb_status(t: Tables, art_start: DataFrame, month, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Per (patient, milestone): TB screening status of the TB obs nearest the milestone within 14 days."""
    obs = tb_screening_obs(t, codes).select("person_id", "obs_id", "obs_datetime", "status")
    m = milestone_matches(anchors_of(art_start), obs, "person_id", "anchor", "obs_datetime", month,
                          codes.milestone_cycle_months, codes.milestone_half_window_days,
                          ["obs_id", "obs_datetime", "status"], ["obs_datetime", "obs_id"])
    return m.select(F.col("person_id").alias("patient_id"), "month", "milestone", "_best.obs_id",
                    "_best.obs_datetime", "_best.status")
