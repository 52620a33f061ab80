"""Analysis of suspected ghost postings: roles that are advertised but may never be filled."""
