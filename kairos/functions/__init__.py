"""Column functions: calendar periods, hour parsing and scalar transforms."""
