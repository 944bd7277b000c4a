SELECT * EXCLUDE (load_no) FROM (${xrp_appended_rows})
