"""tablewatch: data-quality checks, daily metrics and incident reporting as
Spark DataFrame operators."""

__version__ = "0.1.0"
