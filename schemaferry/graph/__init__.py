"""Iterative graph algorithms on DataFrames.

A graph is an edge list (node, via) of 64-bit ids. Each iteration is a join and an aggregation
whose result is checkpointed to shared storage, so losing an executor requires recomputing at
most one iteration.
"""
