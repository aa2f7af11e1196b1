"""Reports on income, turnout and standings, computed from the source tables."""
