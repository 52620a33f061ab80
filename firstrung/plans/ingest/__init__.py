"""Load landed CSV records into flat raw tables and quarantine invalid records."""
