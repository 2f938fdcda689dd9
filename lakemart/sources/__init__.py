"""Readers for raw tables and databases, and writers for warehouse tables."""
