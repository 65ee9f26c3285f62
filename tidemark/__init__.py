"""Drift monitoring for fleets of machine-learning models, as Spark jobs.

``functions`` contains column expressions and ``operators`` contains DataFrame transformations.
``ml`` trains and applies classifiers. ``sources`` reads and writes data. ``jobs`` and
``streaming`` handle the side effects of batch and streaming workloads, and ``plans`` connects
these layers to a directory of monitoring tables.
"""

__version__ = "0.1.0"
