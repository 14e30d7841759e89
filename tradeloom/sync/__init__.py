"""Batch sync jobs that keep the warehouse's ``orders`` and ``products`` tables up to date."""
