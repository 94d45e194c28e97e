"""The daily usage reports and their history."""
