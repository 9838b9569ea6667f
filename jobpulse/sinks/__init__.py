"""Writers for the result table, the raw event table, the job table and the topic."""
