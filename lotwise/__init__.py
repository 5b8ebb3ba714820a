"""lotwise: a Spark-native parking-occupancy warehouse.

Cleans a zone-capacity register and sensor occupancy readings into a zone
dimension and an occupancy fact table, checks their quality, loads them as
catalog tables with report views, exports them as CSV or over JDBC, and
reports occupancy by zone, hour and peak period, with dashboard panels and
streaming variants of the load and the monitors.
"""

__version__ = "0.1.0"
