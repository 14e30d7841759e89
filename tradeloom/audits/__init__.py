"""Data quality audits for the sync jobs: excluded rows, arbitrary tie-breaks and missed changes."""
