"""Replication and modelling operators over DataFrames."""
