"""Readers for the landed tables, CRM response bodies and staged CSV."""

from billscope.sources.tables import (
    read_billings, read_bills, read_crm_responses, read_societies,
    read_society_items, read_table, table_path,
)
from billscope.sources.crm import parse_crm_responses, crm_organisations
from billscope.sources.csv import read_csv_table

__all__ = [
    "read_billings", "read_bills", "read_crm_responses", "read_societies",
    "read_society_items", "read_table", "table_path", "parse_crm_responses",
    "crm_organisations", "read_csv_table",
]
