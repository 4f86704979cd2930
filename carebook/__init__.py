"""carebook: longitudinal HIV-care registers on Spark.

From raw clinic tables (people, visits, coded observations) it derives drug
regimens, pregnancy episodes and care enrollment, selects facility cohorts as
of a date, computes per-patient measures and assembles row-per-patient
registers for all facilities in one Spark plan.
"""

__all__ = ["jobs", "config", "session"]
