"""Star schema loading, reporting and warehouse orchestration."""
