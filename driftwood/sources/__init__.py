"""Sources and sinks: landing-area files, CSV/JSON readers and writers, named tables, HTTP fetches."""
