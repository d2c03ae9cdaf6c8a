"""Data quality audits of the topic, events and warehouse for issues the loader does not report."""
