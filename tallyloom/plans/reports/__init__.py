"""Report tables, dashboard data and business analyses."""
