-- The state-years of three sources before repeated keys are settled.
SELECT 'survey' AS source, gwcode, year FROM survey_keys
UNION ALL SELECT 'governance', gwcode, year FROM keyed_governance
UNION ALL SELECT 'population', gwcode, year FROM keyed_estimates
