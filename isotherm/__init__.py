"""Weather-station temperature analytics on PySpark.

``functions`` contains column expressions, ``operators`` DataFrame transformations, ``sources``
readers and writers, ``plans`` the batch jobs built from them, and ``streaming`` the streaming jobs.
"""

__version__ = "0.2.0"
