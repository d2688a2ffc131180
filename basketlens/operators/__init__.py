"""DataFrame-to-DataFrame builders of the dimensional model and its aggregates.

Each builder takes the DataFrames it reads as arguments and returns a lazy
DataFrame; nothing here triggers a Spark action.
"""
