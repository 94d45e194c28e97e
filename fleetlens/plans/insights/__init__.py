"""Analyses of installs, modules and devices beyond the daily reports."""
