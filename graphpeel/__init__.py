"""Distributed k-core and connected-component jobs on Spark DataFrames."""
