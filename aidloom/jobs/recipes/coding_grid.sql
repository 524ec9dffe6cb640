SELECT DISTINCT gwcode, unnest(range(1990, 2025))::INT AS year FROM survey_keys WHERE gwcode IS NOT NULL
