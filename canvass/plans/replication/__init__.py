"""Table replication between stores (full refresh, append or upsert) and replica audits."""
