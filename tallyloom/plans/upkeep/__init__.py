"""Sales table maintenance: handling duplicates, corrections, late-arriving data and additional sources."""
