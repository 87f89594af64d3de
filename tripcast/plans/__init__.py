"""Table builders, reports, loads and job entry points."""
