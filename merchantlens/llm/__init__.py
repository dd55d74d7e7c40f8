"""Preparation of training text on Spark: scoring, extraction, deduplication, scanning, mixing and storage.

Each module holds one operator with a DataFrame interface and the query that
applies it to a folder of tables.
"""
