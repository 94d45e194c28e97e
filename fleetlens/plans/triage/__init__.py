"""Triage of the dependency bot's pull requests. Plans are output as tables; nothing here calls the Git hosting API."""
