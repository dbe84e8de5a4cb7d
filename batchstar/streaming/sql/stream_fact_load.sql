SELECT * EXCLUDE (is_resolved), if(is_resolved, 'loaded', 'parked') AS status
FROM ({{looked_up_silver}})
