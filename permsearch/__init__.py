"""permsearch: permission-aware enterprise search and ranking evaluation on Spark.

Every operator is a function from DataFrames to a DataFrame, so jobs chain with
``DataFrame.transform`` and stay one lazy plan that Catalyst can optimise.
The ``jobs`` module wires the operators to the stored tables.
"""

__version__ = "0.1.0"
