"""End-to-end jobs over a folder of input tables.

Every job takes a ``SparkSession`` and the folder holding the raw tables
(``yellow_trips``, ``green_trips``, ``fhv_trips``, ``fhvhv_trips``,
``trip_messages``, ``taxi_zones``, ``weather_daily``,
``points_of_interest``, ``holiday_rules``) and returns a DataFrame. Jobs
that store tables write them under the session's output folder (see
:mod:`cabflow.session`).
"""
