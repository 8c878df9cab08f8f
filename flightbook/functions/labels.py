"""Placeholder labels for unattributed and total rows in reports."""

UNATTRIBUTED = "UNATTRIBUTED (line item has no campaign)"
NO_CAMPAIGN = "(no campaign on line item)"
ALL = "ALL"
ALL_BRANDS = "ALL BRANDS"
