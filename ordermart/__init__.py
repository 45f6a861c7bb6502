"""ordermart: a PySpark warehouse for food-delivery orders.

Sub-packages: ``sources`` (readers and the warehouse writer), ``functions``
(column helpers), ``operators`` (reusable joins, aggregates, windows),
``plans`` (table and report builders), ``streaming`` (Structured Streaming
jobs) and ``jobs`` (runnable entry points taking a session and a source
folder).
"""

__version__ = "0.1.0"
