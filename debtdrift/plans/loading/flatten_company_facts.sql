select * exclude (fetch_id) from fetched_facts
