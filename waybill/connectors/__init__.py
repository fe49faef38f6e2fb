"""Plugin sink connectors: the connector interface, an allowlist-based loader and a directory-backed connector."""
