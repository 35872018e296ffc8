WITH appended AS (
  SELECT seq, section, range_start, range_end FROM proc_ranges
  UNION ALL
  SELECT CAST((SELECT max(seq) FROM proc_ranges) + row_number() OVER (ORDER BY range_start, range_end, section) AS INTEGER),
         section, range_start, range_end
  FROM (SELECT DISTINCT section, range_start, range_end FROM range_fixes)
),
moved AS (
  SELECT seq, CASE range_start WHEN '81105' THEN 'Molecular Pathology Tier I' ELSE section END AS section, range_start,
         CASE range_start WHEN '80143' THEN '80304' WHEN '80305' THEN '80399' WHEN '90460' THEN '90475'
                          WHEN '81105' THEN '81383' ELSE range_end END AS range_end
  FROM appended
),
needed AS (
  SELECT * FROM moved WHERE section IS NULL OR section NOT IN (
    'Prolonged Services', 'Adaptive Behavior Services', 'Non-Face-to-Face Evaluation and Management Services',
    'Hospital Observation Services', 'Special Evaluation and Management Services', 'Newborn Care Services',
    'Delivery/Birthing Room Attendance and Resuscitation Services',
    'Inpatient Neonatal Intensive Care Services and Pediatric and Neonatal Critical Care Services',
    'Cognitive Assessment and Care Plan Services',
    'Genomic Sequencing Procedures and Other Molecular Multianalyte Assays',
    'General Behavioral Health Integration Care Management')
)
SELECT seq, section,
  CASE section WHEN 'Diagnostic/Screening Processes or Results' THEN '3006F' ELSE range_start END AS range_start,
  CASE section WHEN 'Diagnostic/Screening Processes or Results' THEN '33015' ELSE range_end END AS range_end
FROM needed
