"""The airline jobs: loads, lookups, route reports, audits and analyses."""
