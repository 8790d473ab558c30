SELECT * EXCLUDE (sequence_no) FROM ({{filter_alerts}})
