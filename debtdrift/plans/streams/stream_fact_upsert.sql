select * exclude (merge_action) from merge_fact_loads
