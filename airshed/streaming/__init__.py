"""Incremental jobs. Each call processes the data that has arrived since the previous run and then returns.

Readings can arrive weeks late and must still be included, so no job sets a watermark. Without one, Spark's
state store would have to hold the full history on the executors. Stateful jobs instead keep their state in a
table partitioned by observation date, and each micro-batch reads only the affected partitions.
"""
