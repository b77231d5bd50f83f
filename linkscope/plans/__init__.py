"""Multi-table plans: the full refresh, dump ingest, refresh after changes and the ad-hoc SQL surface."""
