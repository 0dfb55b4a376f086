"""PII detection and redaction: regexes generate candidate spans, and gradient-boosted trees classify ambiguous ones.

All corpus-wide processing, including tree inference, uses built-in Spark expressions and requires no shuffle.
"""
