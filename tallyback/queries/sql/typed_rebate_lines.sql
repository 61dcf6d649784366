SELECT * EXCLUDE (bad_data_flag) FROM flagged_lines
