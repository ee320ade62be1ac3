"""DataFrame -> DataFrame operators over record logs, changelog tables, and service logs."""
