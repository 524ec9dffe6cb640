SELECT gwcode, year, natural_dis_past_5 FROM shock_history
