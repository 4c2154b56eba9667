"""Readers that turn landed raw tables into typed, long DataFrames."""
