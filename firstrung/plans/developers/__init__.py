"""Developer survey analyses: AI adoption, technology usage, and how both relate to postings."""
