"""Jobs that process weather observation files, daily calendar files and fetched calendar pages."""
