"""Scoring, clustering and forecasting models. Each module defines a model's steps and a function that runs them."""
