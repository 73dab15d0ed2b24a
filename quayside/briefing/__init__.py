"""Executive briefing that summarizes a run's results for sourcing decision makers."""
