"""shoplake: a Spark-native e-commerce lakehouse.

Raw order exports, clickstream files and exchange-rate feeds are typed into
incremental silver tables, modelled into a star schema with hashed keys, checked
for quality and reported on, all with DataFrame operations that Catalyst plans.
"""

__version__ = "0.1.0"
