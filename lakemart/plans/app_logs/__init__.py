"""Mobile app logs: parsing of three-level nested JSON messages and analysis of their events."""
