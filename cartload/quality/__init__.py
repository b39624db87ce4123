"""Data quality audits that diagnose problems in fetched, landed and published orders."""
