"""Lazy DataFrame -> DataFrame operators: curation, titles, genre network, years,
age since release, runtime, selections, trends, proximity and input audits."""
