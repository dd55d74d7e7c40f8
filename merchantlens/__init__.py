"""Merchant panel and credit analytics on Spark.

Entity-by-month panels of card merchants, principal settlement bank, own
offers against market loans, term imputation, fixed-effects growth models,
winner cohorts and their credit reports, all as lazy DataFrame jobs.
"""

__version__ = "0.1.0"
