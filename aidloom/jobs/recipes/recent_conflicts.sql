SELECT gwcode, year, internal_conflict_past_5 FROM shock_history
