"""A bank's data warehouse on PySpark: validated loads, ledger marts, Form 101 and the loan mart."""

__version__ = "0.1.0"
