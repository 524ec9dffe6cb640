SELECT gwcode, year, variable, observed,
    avg(observed) OVER (PARTITION BY gwcode, variable) AS between_state, observed - between_state AS within_state
FROM analysis_panel UNPIVOT INCLUDE NULLS (
    observed FOR variable IN (barriers_total, advocacy, entry, funding, v2xcs_ccsi, v2x_polyarchy)
)
