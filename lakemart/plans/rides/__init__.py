"""Ride orders: the detail and summary layers, passenger KPIs, finance and models."""
