SELECT DISTINCT * EXCLUDE (received_at), @run_time() AS load_timestamp FROM flagged_lines
