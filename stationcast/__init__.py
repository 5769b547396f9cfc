"""stationcast: a Spark-native pipeline for daily weather-station data.

The package cleans raw monthly station files into temperature, pressure and
humidity observations, fits one linear model per measure, and scores
(station, time) requests into report lines labelled Rain, Snow or Sunny.

Every operator is a function from DataFrames to a DataFrame built from
Spark SQL expressions, so Catalyst plans and distributes the work.

Subpackages:

* ``sources``   - readers for the raw tables, the station list, the fetch log
                  and the observation archive.
* ``functions`` - column expressions shared by the operators (parsing,
                  hashing, formatting, the condition rule).
* ``operators`` - cleaning, profiling, regression and scoring operators.
* ``plans``     - end-to-end jobs that write their results (cleaning,
                  upserts, backfills, report files).
* ``streaming`` - Structured Streaming versions of the cleaning and scoring
                  jobs.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
