"""Predictive models for delivery operations, each trained with Spark on data from before a cutoff date."""
