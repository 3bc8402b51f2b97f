"""Readers for the stored tables: labelled events, uploaded CSV lines, model
documents, announcements, accuracy targets and keyed time series."""
