"""Readers for the clinical tables and the CSV/JSON extract formats."""

from vitalspan.sources.tables import ClinicalTables

__all__ = ["ClinicalTables"]
