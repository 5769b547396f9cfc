"""The weather-condition rule applied to a scored record.

The first matching rule wins, on unrounded predictions:

1. temperature <= 7 and humidity >= 80          -> Snow
2. 7 < temperature <= 11 and humidity >= 70      -> Rain
3. local hour <= 6 or local hour >= 18 (night)   -> Rain
4. otherwise                                     -> Sunny

A null temperature or humidity gives a null label rather than Sunny.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SNOW, RAIN, SUNNY = "Snow", "Rain", "Sunny"


def condition(temperature: Column, humidity: Column, hour: Column) -> Column:
    t, h = temperature, humidity
    return (F.when(t.isNull() | h.isNull(), F.lit(None).cast("string"))
            .when((t <= 7) & (h >= 80), SNOW)
            .when((t > 7) & (t <= 11) & (h >= 70), RAIN)
            .when((hour <= 6) | (hour >= 18), RAIN)
            .otherwise(SUNNY))
