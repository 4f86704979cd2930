"""Column expressions for dates, ages and cell rendering."""
