"""General operators over event tables; they know nothing about medicine."""
