"""End-to-end jobs run by a scheduler or an analyst."""
