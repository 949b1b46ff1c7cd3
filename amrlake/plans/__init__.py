"""Query plans: records, reports, panels, enrichment, checks and analyses."""
