"""End-to-end jobs over the estate's tables.

Each job takes ``(spark, tables_dir)`` plus optional output paths and returns
its result as a DataFrame; the building blocks it chains live in
``clientele.operators`` and ``clientele.functions``.
"""
