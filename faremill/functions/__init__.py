"""Column expressions shared by cleaning and reporting."""
