"""Entry-level tech job market metrics over time and by location, role and industry."""
