-- Testing entry point label per person, decoded through concept names, else 'Other'.
WITH labels AS (
  SELECT CAST(concept_id AS VARCHAR) AS v,
    CASE name WHEN 'MOBILE VOLUNTARY COUNSELING AND TESTING' THEN 'MVCT'
              WHEN 'MATERNAL CHILD HEALTH PROGRAM' THEN 'MCH'
              WHEN 'PREVENTION OF MOTHER-TO-CHILD TRANSMISSION OF HIV' THEN 'PMTCT'
              WHEN 'VOLUNTARY COUNSELING AND TESTING CENTER' THEN 'VCT'
              WHEN 'TUBERCULOSIS' THEN 'TB'
              WHEN 'HOME BASED TESTING PROGRAM' THEN 'HCT'
              WHEN 'INPATIENT CARE OR HOSPITALIZATION' THEN 'IPD'
              WHEN 'PROVIDER INITIATED TESTING AND COUNSELING' THEN 'PITC'
              WHEN 'PEDIATRIC OUTPATIENT CLINIC' THEN 'POC' END AS label
  FROM concept)
SELECT a.person_id, coalesce(l.label, 'Other') AS entry_point
FROM {attribute_columns} a LEFT JOIN labels l ON l.v = a.entry_point AND l.label IS NOT NULL
