"""Batch transformations and jobs over responses, messages, events and predictions."""
