"""Clinical plans: derived tables, cohorts, per-patient measures and registers."""
