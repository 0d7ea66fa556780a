"""Plans: the study's named queries and pipelines over a folder of source tables."""
