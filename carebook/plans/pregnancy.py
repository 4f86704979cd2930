"""Pregnancy rows: evidence flags and delivery-date estimates per person and
visit day, one chosen due date, and numbered pregnancy episodes.

All flags and estimates come from one scan of the pregnancy questions joined
to live encounters; episode numbering is a true recurrence (the limit depends
on where the current episode began), computed per person with a higher-order
``aggregate`` over that person's sorted visit days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carebook.config import DEFAULT_CODES, Codes
from carebook.functions.dates import add_days_rounded, as_of_ts, day_start
from carebook.plans.base import live, live_people, obs_where
from carebook.sources.tables import Tables

EVIDENCE_FLAGS = ["pregstatus", "probpreg", "testpreg", "reasnvispreg", "ancpreg", "arvpreg", "dangerpreg",
                  "fundpreg", "durpreg", "eddpreg"]


def pregnancy_concepts(codes: Codes = DEFAULT_CODES) -> list[int]:
    c = codes
    qs = {c.preg_status[0], *c.preg_probable[0], c.preg_test[0], c.preg_test_other[0], *c.preg_visit_reason[0],
          c.preg_antenatal[0], *[q for q, _ in c.preg_arv], c.preg_arv_other[0], *c.preg_stated_edd,
          c.preg_fundal_height, c.preg_gestation_weeks_or_months, c.preg_gestation_weeks, c.preg_lmp}
    return sorted(qs)


def _is(q, a=None) -> Column:
    c = F.col("concept_id").isin(list(q)) if isinstance(q, (list, tuple)) else (F.col("concept_id") == q)
    return c if a is None else c & F.col("value_coded").isin(list(a) if isinstance(a, (list, tuple)) else [a])


def pregnancy_obs(t: Tables, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Pregnancy obs of live encounters, with the visit day and whether the person is live."""
    enc = live(t.encounter).select("encounter_id", "form_id", "encounter_datetime")
    people = live_people(t).withColumn("_live_person", F.lit(True))
    return (obs_where(t, concepts=pregnancy_concepts(codes)).join(enc, "encounter_id")
            .join(people, "person_id", "left")
            .withColumn("_live_person", F.coalesce("_live_person", F.lit(False)))
            .withColumn("pregnancy_date", day_start(F.col("encounter_datetime"))))


def _evidence_conditions(codes: Codes) -> dict[str, Column]:
    v = F.col("value_coded")
    person = F.col("_live_person")
    c = codes
    test_q, test_not = c.preg_test_other
    arv_q, arv_not = c.preg_arv_other
    arv_pairs = F.lit(False)
    for q, a in c.preg_arv:
        arv_pairs = arv_pairs | _is(q, a)
    return {
        "pregstatus": person & _is(*c.preg_status) & (F.col("form_id") != c.pregnancy_exclusion_form),
        "probpreg": person & _is(*c.preg_probable),
        "testpreg": person & (_is(*c.preg_test) | (_is(test_q) & (v != test_not))),
        "reasnvispreg": person & _is(*c.preg_visit_reason),
        "ancpreg": person & _is(*c.preg_antenatal),
        "arvpreg": person & (arv_pairs | (_is(arv_q) & ~v.isin(*arv_not))),
        "dangerpreg": F.lit(False),
        "fundpreg": _is(c.preg_fundal_height),
        "durpreg": _is((c.preg_gestation_weeks_or_months, c.preg_gestation_weeks)),
        "eddpreg": person & _is(c.preg_stated_edd) & F.col("value_datetime").isNotNull(),
    }


def pregnancy_evidence(t: Tables, codes: Codes = DEFAULT_CODES, obs: DataFrame | None = None) -> DataFrame:
    """Per (person, visit day) with any evidence: ten 0/1 pregnancy flags."""
    obs = obs if obs is not None else pregnancy_obs(t, codes)
    conds = _evidence_conditions(codes)
    per = obs.groupBy("person_id", "pregnancy_date").agg(
        *[F.max(F.coalesce(c, F.lit(False)).cast("int")).alias(n) for n, c in conds.items()])
    return per.filter(F.greatest(*[F.col(n) for n in EVIDENCE_FLAGS]) == 1).select(
        "person_id", "pregnancy_date", *EVIDENCE_FLAGS)


def _estimate_rules(codes: Codes) -> dict[str, list[tuple[Column, Column]]]:
    """Per estimate column, its rules in priority order (a later rule overrides an earlier one)."""
    v = F.col("value_numeric")
    ts = F.col("obs_datetime")
    vd = F.col("value_datetime")
    person = F.col("_live_person")
    c = codes
    term = c.term_days
    months_or_weeks = c.preg_gestation_weeks_or_months
    return {
        "edd_fh": [(_is(c.preg_fundal_height), add_days_rounded(ts, term - 7 * v))],
        "edd_wkmn": [(_is(months_or_weeks) & (v <= c.gestation_months_max), add_days_rounded(ts, term - 30 * v)),
                     (_is(months_or_weeks) & (v > c.gestation_months_max), add_days_rounded(ts, term - 7 * v)),
                     (_is(c.preg_gestation_weeks), add_days_rounded(ts, term - 7 * v))],
        "edd_lmp": [(person & _is(c.preg_lmp) & vd.isNotNull(), F.timestamp_add("DAY", F.lit(c.lmp_to_edd_days), vd))],
        "edd_edc": [(person & _is(c.preg_stated_edd) & vd.isNotNull(), vd)],
    }


def pregnancy_due_date_estimates(t: Tables, codes: Codes = DEFAULT_CODES, obs: DataFrame | None = None) -> DataFrame:
    """Per (person, visit day) where a rule matched: delivery-date estimates by four methods."""
    obs = obs if obs is not None else pregnancy_obs(t, codes)
    rules = _estimate_rules(codes)
    aggs, any_rule = [], F.lit(False)
    for name, col_rules in rules.items():
        rank, value = None, None
        for i, (cond, est) in enumerate(col_rules):
            rank = F.when(cond, i) if rank is None else rank.when(cond, i)
            value = F.when(cond, est) if value is None else value.when(cond, est)
            any_rule = any_rule | F.coalesce(cond, F.lit(False))
        key = F.when(rank.isNotNull(), F.struct(rank.alias("r"), F.col("obs_datetime"), F.col("obs_id")))
        aggs.append(F.max_by(F.struct(value.alias("v")), key).alias(name))
    per = (obs.withColumn("_any", any_rule).filter("_any")
           .groupBy("person_id", "pregnancy_date").agg(*aggs))
    return per.select("person_id", "pregnancy_date", *[F.col(f"{n}.v").alias(n) for n in rules])


DUE_DATE_SOURCES = [("edd_lmp", "LMP"), ("edd_edc", "EDC"), ("edd_wkmn", "GEST"), ("edd_fh", "FH")]


def pregnancy_due_date(estimates: DataFrame, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """One due date per row by source priority, its source, and whether the visit is too late for it."""
    due = F.coalesce(*[F.col(c) for c, _ in DUE_DATE_SOURCES])
    source = None
    for c, label in DUE_DATE_SOURCES:
        source = F.when(F.col(c).isNotNull(), label) if source is None else source.when(F.col(c).isNotNull(), label)
    invalid = F.coalesce(
        (F.col("pregnancy_date") >= F.timestamp_add("DAY", F.lit(codes.due_date_stale_days), due)).cast("int"),
        F.lit(0))
    return estimates.select("person_id", "pregnancy_date", due.alias("due_date"), source.alias("due_date_source"),
                            invalid.alias("due_date_invalid"))


def number_episodes(rows: DataFrame, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """``(person_id, pregnancy_date, episode)`` for people with a valid due date.

    Walks each such person's rows that have a due date, in date order: a due
    date past the current limit (or the first row) opens a new episode whose
    limit is that visit day plus the episode span.
    """
    eligible = (rows.filter(F.col("due_date").isNotNull() & (F.col("due_date_invalid") == 0))
                .select("person_id").distinct())
    walk = rows.filter(F.col("due_date").isNotNull()).join(eligible, "person_id", "left_semi")
    per = walk.groupBy("person_id").agg(
        F.array_sort(F.collect_list(F.struct("pregnancy_date", "due_date"))).alias("days"))
    span = codes.pregnancy_window_weeks * 7
    init = F.struct(F.lit(0).alias("ep"), F.lit(None).cast("timestamp_ntz").alias("lim"),
                    F.array().cast("array<int>").alias("eps"))

    def step(acc, x):
        new = acc["lim"].isNull() | (x["due_date"] > acc["lim"])
        ep = F.when(new, acc["ep"] + 1).otherwise(acc["ep"])
        lim = F.when(new, F.timestamp_add("DAY", F.lit(span), x["pregnancy_date"])).otherwise(acc["lim"])
        return F.struct(ep.alias("ep"), lim.alias("lim"), F.concat(acc["eps"], F.array(ep)).alias("eps"))

    walked = per.select("person_id", "days", F.aggregate("days", init, step)["eps"].alias("eps"))
    return walked.select("person_id", F.inline(F.arrays_zip(
        F.transform("days", lambda d: d["pregnancy_date"]).alias("pregnancy_date"),
        F.col("eps").alias("episode"))))


def pregnancy_episodes(t: Tables, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """The pregnancy table: per (person, visit day) due date, source, flags and episode number."""
    obs = pregnancy_obs(t, codes)
    evidence = pregnancy_evidence(t, codes, obs)
    estimates = pregnancy_due_date_estimates(t, codes, obs)
    due = pregnancy_due_date(estimates, codes)
    rows = (evidence.join(due, ["person_id", "pregnancy_date"], "full")
            .select("person_id", "pregnancy_date", "due_date", "due_date_source",
                    F.coalesce("due_date_invalid", F.lit(0)).alias("due_date_invalid"),
                    *[F.coalesce(F.col(f), F.lit(0)).alias(f) for f in EVIDENCE_FLAGS]))
    episodes = number_episodes(rows, codes)
    return (rows.join(episodes, ["person_id", "pregnancy_date"], "left")
            .withColumn("episode", F.coalesce("episode", F.lit(0)))
            .select("person_id", "pregnancy_date", "due_date", "due_date_source", "due_date_invalid", "episode",
                    *EVIDENCE_FLAGS))


def pregnancy_episode_due_dates(pregnancy: DataFrame, as_of) -> DataFrame:
    """Per person, one due date per episode seen before ``as_of``, by episode, later repeats removed."""
    rows = pregnancy.filter((F.col("episode") > 0) & (F.col("pregnancy_date") < as_of_ts(as_of)))
    per_episode = rows.groupBy("person_id", "episode").agg(
        F.max_by("due_date", "pregnancy_date").alias("due_date"))
    return per_episode.groupBy("person_id").agg(
        F.array_distinct(F.transform(F.array_sort(F.collect_list(F.struct("episode", "due_date"))),
                                     lambda x: x["due_date"])).alias("due_dates"))
