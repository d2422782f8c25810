"""lendbook: loan-book, ledger and payment analytics as Spark DataFrame jobs.

Every job is a pure function from DataFrames to a DataFrame; report dates,
rules and policies are arguments.  Readers live in ``lendbook.sources``,
column helpers in ``lendbook.functions``, reusable relational building blocks
in ``lendbook.operators``, the business jobs in ``lendbook.plans`` and the
continuous versions in ``lendbook.streaming``.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
