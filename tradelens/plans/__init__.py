"""Domain plans: each function maps input DataFrames to a result DataFrame.

``plans.jobs`` runs them over a folder of tables.
"""
