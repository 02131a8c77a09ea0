"""wardwatch: hospital bed-occupancy analytics on Spark.

The library turns raw extracts of a bed-management database (buildings, wards,
rooms, patients, visits, admissions and room stays) into the current census, bed
capacity, occupancy by patient category and room type, occupancy rates and the
bed-occupancy report. It also audits login requests against the accounts table in
bulk and cleans loosely typed bed counts reported by wards.

Everything is a lazy DataFrame transformation built from Spark's own operators:

* ``wardwatch.sources``   read the source tables with declared schemas (Parquet, JDBC)
* ``wardwatch.functions`` column expressions: categories, rates, number cleaning, labels
* ``wardwatch.operators`` DataFrame operators: census joins, capacity, occupancy, audit
* ``wardwatch.plans``     whole jobs ``(spark, source_dir) -> DataFrame``
* ``wardwatch.streaming`` the audit, census and bed-return jobs as streaming queries
"""

from wardwatch.codes import Codes, DEFAULT_CODES

__all__ = ["Codes", "DEFAULT_CODES"]
