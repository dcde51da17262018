"""Data quality audits of crawls and loads, covering received data, validation failures and rejected records."""
