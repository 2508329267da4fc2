"""DataFrame -> DataFrame operators: topic extraction, catalog, request replay and reports."""
