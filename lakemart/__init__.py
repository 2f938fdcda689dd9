"""Warehouse jobs for rides, wallet payments and instalment loans, written as Spark DataFrame plans."""

__version__ = "0.1.0"
