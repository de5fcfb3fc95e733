"""gridcast: analytics and forecasting for gridded traffic time series on Spark.

Every operator is a plain function from DataFrame to DataFrame, parameterised by
key, time and value columns where that makes sense, so it composes with
``DataFrame.transform``. Jobs that read whole tables live in ``gridcast.plans``
and ``gridcast.streaming``.
"""

__version__ = "0.1.0"
