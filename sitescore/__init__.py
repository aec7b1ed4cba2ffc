"""Location scoring for micromobility siting, on Spark.

Turns taxi trips into hourly demand scores per zone, matches arrest records to
locations on a coordinate grid and counts them per day and offence, builds the
location dimension and finds the arrest cells missing from it.
"""

__version__ = "0.1.0"
