"""DataFrame operators: cleaning, spatial tagging, scoring, audits, analytics."""
