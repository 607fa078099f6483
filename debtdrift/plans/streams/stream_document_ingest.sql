select * from fetched_facts
