"""Ready-to-run jobs ``(spark, root) -> DataFrame`` over an export folder."""
