"""Summaries, analyses, dashboard sheets and batch jobs built from the operators."""
