"""tillroll: batch and streaming analytics for an online shop, built on Spark.

The package turns six raw shop exports (shoppers, products, order headers,
order lines, reviews and a behaviour event log) into cleaned tables, a
line-level sales fact, published marts and dashboard tables. Every operator
is a function from DataFrames to DataFrames made of Spark's own expressions,
so Catalyst plans, prunes and distributes the work.
"""

__version__ = "0.1.0"
