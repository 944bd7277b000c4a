SELECT * EXCLUDE (load_no) FROM (${xrp_loaded_rows})
